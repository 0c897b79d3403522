"""Named jobs over a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

SQL constants beside a job state the same result in DuckDB's dialect over the
tables registered as views; the tests compare the two.
"""
