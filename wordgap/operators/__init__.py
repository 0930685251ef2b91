"""Reusable plans: dense numbering, extremes, top-k, range joins, latest per key, sketches."""
