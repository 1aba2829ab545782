"""sluice: lakehouse data jobs on open-source Apache Spark.

The package loads clean and messy CSV deliveries, joins and aggregates
tables, keeps versioned Parquet tables with time travel and restore,
compacts and clusters data, maintains streaming aggregates, and exchanges
tables with SQL databases over JDBC. Every job is an ordinary DataFrame,
Spark SQL or Structured Streaming plan.

Sub-packages:

* ``functions`` - column expressions (strict date parsing, CSV field
  splitting, text normalisation).
* ``sources`` - CSV, Parquet, file listings, managed tables and JDBC.
* ``operators`` - relational building blocks, latest-row selection,
  versioned tables, merges, hierarchies, time-series and sketches.
* ``streaming`` - Structured Streaming jobs over appended tables.
* ``plans`` - end-to-end jobs, one function per published result.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans", "session"]
