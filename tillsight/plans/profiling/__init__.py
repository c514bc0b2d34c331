"""Queries that profile tables and distributions."""
