"""Spark SQL expression builders that use built-in functions.

Each helper takes column names or expressions as SQL strings and returns an expression that can be
nested without extra parentheses. A SQL string needs one JVM call, whereas the equivalent Column
expression needs hundreds; on these wide tables that saves seconds per query plan.
"""
