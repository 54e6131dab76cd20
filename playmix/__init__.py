"""Weekly category shares of American-football plays, from raw feeds to chart-ready tables, on Spark."""

__version__ = "0.1.0"
