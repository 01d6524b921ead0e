"""Star-schema warehouse loads on Spark.

Reads order-entry source extracts, stages them, loads a sales fact with
customer, product, employee, territory and calendar dimensions, keeps the
dimensions as type-2 history and appends facts past a logged watermark.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
