"""tallyhouse: batch and streaming analytics for a small online shop, written for Spark.

Raw inputs (customer exports, a login feed, orders, order lines, coupons and a product
catalogue) are loaded from files, refined into warehouse tables and summarised into reports.
Every transformation is a function from DataFrames to a DataFrame; only the modules under
``sources`` and ``sinks`` touch storage.
"""

__version__ = "0.1.0"
