"""Queries for data ingestion and validation."""
