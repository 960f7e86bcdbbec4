"""paysplit: sales-commission and revenue-attribution jobs on Apache Spark.

The package turns billing extracts (payments, charges, orders, ownership,
staff, split rules, fees and partner profit lookups) into per-order
commissions and the four period reports: direct and partner details and
summaries.  Every step is a DataFrame -> DataFrame function so that Catalyst
plans the whole job; see ``paysplit.jobs`` for the ready-made entry points.
"""

from paysplit.config import Period, RunConfig

__all__ = ["Period", "RunConfig"]
