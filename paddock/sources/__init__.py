"""Readers and writers: source tables, API pages, raw archives, the warehouse and the fetcher."""
