"""Readers for tables, CSV files, archives and bitmaps, and storage for job outputs."""
