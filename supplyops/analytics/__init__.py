"""Analyses that go beyond the dashboards: shortages over time, supplier performance and distributions."""
