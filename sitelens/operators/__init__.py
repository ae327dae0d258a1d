"""Batch operators, one module per domain. Each takes and returns DataFrames."""
