"""Spark-native batch analytics for sales and rental data.

The package cleans raw retail files through bronze, silver and gold tables,
ingests captured pages of a paged sales API into JSON and Avro landing areas,
and answers ranking, revenue, inventory and graph questions over a film-rental
schema. Every job is a DataFrame plan; see ``README.md`` for the catalogue.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
