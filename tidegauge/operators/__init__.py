"""Analytical transformations that take and return DataFrames.

Event logs are always pre-aggregated before a join on ``user_id`` or a window function, so skewed keys are reduced
by map-side aggregation. ``by`` specifies extra grouping columns, which lets a single query plan cover many
experiments, segments or metrics.
"""
