"""Operators that turn raw web text into clean, deduplicated training data."""
