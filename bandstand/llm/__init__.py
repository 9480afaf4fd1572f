"""Operators for preparing language-model training data.

Each module holds one operator and works on DataFrames with any further columns; ``jobs`` applies
them with production settings to whole tables stored as ``<tables_dir>/<table>.parquet``.
"""
