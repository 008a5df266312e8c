"""Freight order and offer analytics on PySpark."""
