"""Readers and writers for tables, CSV exports, text files and persisted state."""
