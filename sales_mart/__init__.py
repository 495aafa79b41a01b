"""sales_mart: a Spark sales warehouse for raw invoice lines.

Raw invoice lines (or uploaded CSV files) are validated, split into staged
valid lines and a quarantine of defective lines, loaded into a star schema of
four dimensions (customer, product, date, location) and two facts (order
lines and orders), and summarised in revenue reports. Every step is a
DataFrame transformation planned by Catalyst; only the loaders and sinks touch
storage.
"""

__all__ = ["schemas"]
