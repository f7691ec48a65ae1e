"""Whole batch jobs: extraction, gates, merges and the tables they write."""
