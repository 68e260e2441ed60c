"""Pure DataFrame transformations with no storage paths or writes.

Any key may be heavily skewed, so rows are aggregated before joins and window functions. This lets
Spark reduce them with map-side partial aggregation before the shuffle.
"""
