"""Column expression builders. Nothing in this package reads data or triggers a Spark job."""
