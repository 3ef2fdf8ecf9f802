"""spendlens: cloud-spend analytics on Spark.

Billing line items, budgets, budget notifications and per-project billing
status go in as tables or streams; reports, audits, cap requests and alerts
come out as DataFrames or stored tables. Every job is a declarative
DataFrame plan so that Catalyst prunes columns, pushes filters into the
Parquet scan and plans partial (map-side) aggregation before each shuffle.
"""

__all__ = ["jobs"]
