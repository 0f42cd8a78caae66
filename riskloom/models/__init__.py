"""Boosted-tree models: training, versioning, scoring, explainability and experiment tracking."""
