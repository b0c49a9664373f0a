"""tillstar: a Spark-native retail warehouse and KPI engine.

Turns the raw extracts of a retailer's order system (orders, lines, payments,
shipments, web sessions and survey answers) into a checked star schema, and
computes sales, ticket, active-user, NPS, conversion, delivery and product
ranking figures from it as marts and cubes, together with data-quality rules
and reconciliation reports.  Every operator is a DataFrame function, so the
same code runs on a laptop and on a cluster.
"""

from tillstar.config import Params

__all__ = ["Params"]
