"""Readers and writers for CSV files, versioned tables, catalog tables and the shared folder."""
