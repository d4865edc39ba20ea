"""Readers and writers: landed tables, corpus files, topic logs, the store."""
