"""Readers and writers for input tables, CSV files, workbooks, versioned outputs and the warehouse."""
