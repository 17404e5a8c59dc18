"""Operators that turn raw text, web pages and conversations into training data."""
