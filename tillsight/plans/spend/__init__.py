"""Queries on members' yearly spend."""
