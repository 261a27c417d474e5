"""Test suite: unit tests are in ``units`` and end-to-end job tests are in ``jobs``."""
