"""Incident analytics on Spark: cleaning, description, spatial joins, series and models as DataFrame operators."""
