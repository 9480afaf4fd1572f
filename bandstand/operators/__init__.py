"""Reusable table operators: dense keys, merges, lookups, sinks and data-quality checks."""
