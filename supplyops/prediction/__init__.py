"""Spark ML models that predict late shipments, upcoming shortages and missing freight charges.

Each model's module defines ``with_features``, which builds the features; ``train``, which fits a model on rows
before a cutoff; and ``score``, which applies a model to the other rows. `jobs` saves and loads the models.
"""
