"""Readers and writers for CSV files, raw export lines, partitioned tables and document collections."""
