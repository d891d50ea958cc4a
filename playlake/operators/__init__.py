"""Skew-tolerant DataFrame operators that stay parallel when one key dominates the data."""
