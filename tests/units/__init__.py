"""Unit tests for individual components, using small datasets built in each test."""
