"""Idempotent batch jobs composed of readers, operators and writers."""
