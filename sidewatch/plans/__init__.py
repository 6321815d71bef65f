"""Ready-made queries. Each takes a session and a data folder, and returns a DataFrame.

The folder holds the tables of :mod:`sidewatch.sources.tables`. A query that runs a storing job gives
it a new scratch folder, so its result can be read until the application ends. To keep the tables,
call the job with a path of your own.

Beside each module, ``<module>_sql`` states the same results in DuckDB's SQL. The tests compare them.
"""
