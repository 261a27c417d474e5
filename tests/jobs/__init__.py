"""Tests of every job against a SQL or brute-force reference, on sample and edge-case tables."""
