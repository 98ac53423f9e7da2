"""Area-level residential fire-risk analytics on Spark.

The package turns raw property, census, inspection and fire-incident
records into census block group (area) tables, builds a dense
area-by-quarter panel with lagged history, and trains and scores a
boosted stump classifier on a time-based holdout. Every step is a
function from DataFrames to a DataFrame, so the work stays inside
Spark's optimizer and runs the same on one machine or a cluster.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
