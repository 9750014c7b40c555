"""Property-listing data engine on Spark.

Raw crawl pages and feed messages go in; typed, validated, de-duplicated
listings and their price and supply metrics come out. Every job is a
DataFrame plan, so Catalyst prunes, pushes down and picks joins, and the
same code runs on a laptop and on a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
