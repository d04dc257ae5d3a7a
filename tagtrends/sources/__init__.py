"""Readers and writers: stored tables, landed feed files, message topics and snapshot sinks."""
