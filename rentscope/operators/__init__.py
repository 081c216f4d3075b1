"""Reusable DataFrame operators: reshaping, key joins, cleaning, data tests and loading."""
