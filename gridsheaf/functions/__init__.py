"""Spark SQL expression builders for the file format and the market calendar.

Each function takes a SQL expression string, usually a column name, and returns another. The
expressions are composable, work in ``selectExpr``, ``where`` and ``spark.sql``, and use only
built-in functions.
"""
