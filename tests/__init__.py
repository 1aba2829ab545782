"""Tests of the library on small rows built by the tests and on the given
tables, against DuckDB, brute-force versions and laws."""
