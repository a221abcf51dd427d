"""Readers and writers: declared-schema table scans, the split lot table, model tables and reports."""
