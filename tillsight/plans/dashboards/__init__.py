"""Queries that supply the dashboards."""
