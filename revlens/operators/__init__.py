"""Reusable DataFrame operators built from Spark's own aggregations, joins and windows."""
