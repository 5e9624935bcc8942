"""Runnable queries and jobs: each takes ``(spark, location)``, reads the store's
tables under ``location`` and returns a DataFrame.  Reference SQL (DuckDB
dialect, tables as views under their own names) sits beside the queries whose
result it states exactly; the tests compare the two."""
