"""Operators for preparing text corpora: scoring, filtering, de-duplication, tokens and packing."""
