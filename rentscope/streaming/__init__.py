"""Structured Streaming ingests that merge each micro-batch idempotently into stored tables."""
