"""Queries on customers, their segments and their lifetime value."""
