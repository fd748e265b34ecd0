"""Readers: raw text layouts, collector JSON lines and Parquet stores."""
