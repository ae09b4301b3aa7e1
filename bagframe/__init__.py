"""Profiling, feature engineering and model evaluation for persons grouped in households, on Spark."""

__version__ = "0.1.0"
