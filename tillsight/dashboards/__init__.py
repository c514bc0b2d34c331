"""Metrics for the house, garden, music, hospital and emissions dashboards."""
