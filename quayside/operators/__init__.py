"""Reusable operators that transform DataFrames or write them within a transaction."""
