"""Readers and writers: typed tables, documents, log files and snapshots."""
