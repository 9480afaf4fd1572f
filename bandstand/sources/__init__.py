"""Readers: raw tables, JSON-lines and CSV file trees, and code-list text."""
