"""Batch job entry points. Each job reads its input paths and publishes a new version of an output directory."""
