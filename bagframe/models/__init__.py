"""Classifiers built on Spark ML, with cross-validation grouped by household."""
