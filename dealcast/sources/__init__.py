"""Readers and writers for tables, export directories, workbooks, CSV files and lead lists."""
