"""Analyses of retail invoice lines: cleaning, customers, products, segments, lifetime value and churn."""
