"""Competitor price and stock intelligence on Apache Spark.

Incoming price lists are routed by layout, parsed, matched to internal products and published as
daily minimum prices, stock levels, code mappings and feed freshness.
"""
