"""Queries for churn analysis and churn models."""
