"""Structured Streaming tasks that apply each micro-batch to a database exactly once."""
