"""Supply-operations analytics for a hospital network, written as PySpark jobs."""

__version__ = "0.1.0"
