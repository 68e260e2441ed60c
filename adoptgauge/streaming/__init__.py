"""Structured Streaming jobs that keep tables current between daily runs.

Rows can arrive weeks late and must still be counted, so no job sets a watermark. Data that needs keyed lookups is
kept in Spark's state store, and append-only data in Parquet tables. The cost of a micro-batch therefore scales
with its input size rather than the accumulated history.
"""
