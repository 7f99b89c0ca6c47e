"""Reports on sender deliveries and intake results.

Data may be heavily skewed by sender, file, address or day. Rows are therefore pre-aggregated before
window functions are applied, leaving at most one row per calendar day in each window partition,
and joins back to row-level data are salted.
"""
