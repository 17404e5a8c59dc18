"""Reusable DataFrame operators: relational helpers, flattening, conformance, upserts, checks."""
