"""Jobs: each reads the stored tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``; optional keyword parameters carry
the defaults the product serves (90 history rows, horizons 1, 3 and 7, ...).
Where a job's result can be stated in SQL, the module keeps that reference
SQL beside it as a ``*_SQL`` constant (DuckDB dialect, tables as views).
"""
