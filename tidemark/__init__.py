"""tidemark: market time-series analytics on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions keyed by
``(symbol, date)``, so one job handles any number of instruments.  The
``jobs`` package wires them to the stored tables: each job takes a Spark
session and the folder holding the tables and returns a DataFrame.
"""

__version__ = "0.1.0"
