"""Readers and writers for input tables, CSV files, incremental tables and job outputs."""
