"""Temporal splits, preprocessing statistics, models, search, evaluation and bundles."""
