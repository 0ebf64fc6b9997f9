"""Scalar and window expressions.

Each helper takes a Spark SQL string, usually a column name, and returns a Spark SQL string for use
in ``selectExpr``, ``where`` or ``expr``. All of them compile to built-in expressions.
"""
