"""Readers of stored tables and of landed board responses."""
