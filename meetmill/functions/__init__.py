"""Column expressions for text, dates, durations, arrays, file names and JSON. All run inside the JVM."""
