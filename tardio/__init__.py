"""Overdue purchase-order follow-up on Spark.

From order lines, the supplier master, buyer accounts and a mail-domain list, the jobs
find lines that are open and late, group them by supplier, branch and buyer, clean and
validate supplier addresses, and produce an outbox of report messages, one CSV file per
message and an append-only history of delivered report lines. Every step is a DataFrame
transformation, so Catalyst plans and distributes the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "schemas"]
