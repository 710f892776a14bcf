"""Complete jobs over a folder of input tables.

Each job function takes ``(spark, data_dir)`` (plus optional output locations) and returns the
job's result as a DataFrame.  Jobs that write reports or tables do so under a fresh folder of the
session's shared work folder unless told where; the returned DataFrame is read back from the
written result, so it is not computed twice.

Reference SQL constants (``*_SQL``) state what some jobs return, as DuckDB queries over the same
tables registered as views under their own names; the tests compare the jobs with them.
"""
