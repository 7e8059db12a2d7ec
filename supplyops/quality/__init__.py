"""Data-quality rules, model tests and freshness checks."""
