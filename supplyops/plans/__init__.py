"""Composite jobs: the warehouse build and the nightly run."""
