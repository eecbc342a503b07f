"""Spark ML models: boosted-tree demand forecaster, linear sequence forecaster,
trip-duration model, and their persistence."""
