"""Data profiling jobs for the raw patient, account and CSV data."""
