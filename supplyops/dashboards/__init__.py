"""Datasets for the executive, inventory, logistics and supplier dashboards."""
