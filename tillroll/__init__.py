"""Retail analytics on Spark: shop reports, data checks, synthetic data and streams.

Every job is a plain function over DataFrames built from Spark's own
expressions, so Catalyst can prune, push down and plan it for any data size.
"""

__version__ = "0.1.0"
