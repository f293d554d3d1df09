"""Readers and writers: input tables, uploaded files, CSV exports, catalog tables and the store."""
