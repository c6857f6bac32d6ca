"""Job-posting analytics on Apache Spark: landed JSON to warehouse tables to market reports."""

__version__ = "0.1.0"
