"""Queries on retail products, periods and markets."""
