"""Readers and writers: typed table scans, raw CSV files, file topics and archives."""
