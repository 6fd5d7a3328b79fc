"""Reusable DataFrame operators built on Spark's own joins, windows and aggregates."""
