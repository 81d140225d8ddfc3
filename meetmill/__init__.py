"""Spark jobs that turn recorded meetings into tables, reports and a search index."""
