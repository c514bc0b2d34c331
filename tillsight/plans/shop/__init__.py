"""Queries on the shop's monthly order files."""
