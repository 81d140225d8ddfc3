"""Readers and writers: input files, datasets, exports, databases and the call store."""
