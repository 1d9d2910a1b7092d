"""Composed jobs over the sales tables, built from operators and functions."""
