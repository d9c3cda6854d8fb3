"""Cloud billing analytics on Spark.

Lands AWS cost responses and the nested GCP billing export, maps cost-centre tags to canonical names, resolves
repeated exports, stages both clouds into one table and aggregates daily spend, with data-quality checks, an audit
trail, reports, estimates and streaming variants. Every job is a DataFrame plan; reading and writing stay at the edges.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
