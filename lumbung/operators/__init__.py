"""Reusable DataFrame operators: surrogate keys and ranks, key lookups, type 1 and type 2 merges,
skew-safe running sums and top-n, statistics and constraint checks."""
