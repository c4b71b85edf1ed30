"""Complete queries over a folder of tables, one function per query.

Every function takes ``(spark, folder)`` and returns a DataFrame; nothing is
collected.  Where a query's result can be stated in SQL, the module also
carries that statement (DuckDB dialect) as a constant ending in ``_SQL``; the
tests run it over the same tables and compare.
"""
