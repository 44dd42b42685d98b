"""tillbook: cleaning and analysis of retail and salesperson-ledger sales data on Spark.

The library turns raw imported tables (orders, order lines, products, stock,
customers, staff and a salesperson ledger) into clean, keyed tables and computes
revenue, ranking, running-total, stock and ledger reports from them.  Every
function takes and returns Spark DataFrames and stays lazy; only the job
functions in :mod:`tillbook.plans.jobs` and :mod:`tillbook.streaming` write.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
