"""Reusable DataFrame operators and fitted models. They take DataFrames and are independent of storage paths."""
