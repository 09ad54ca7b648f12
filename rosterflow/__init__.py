"""rosterflow: personnel-records ETL and workforce analytics on Apache Spark.

The library reads staff and organisational-unit extracts, conforms them with
code dictionaries and deterministic row keys, turns free-text career histories
into dated rows, reports monthly headcount, arrivals and departures per unit,
and merges the results into keyed Parquet or JDBC tables, in batch or as file
drops stream in. Every job is a DataFrame program; see ``rosterflow.plans``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
