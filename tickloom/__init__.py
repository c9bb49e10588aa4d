"""Market feed analytics on PySpark: computes window metrics, alerts and dashboard tables from quotes."""

__version__ = "0.1.0"
