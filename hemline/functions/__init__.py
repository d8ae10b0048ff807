"""Column expressions over named columns, using only Spark's built-in functions.

The expressions are written as SQL strings, so each takes a single JVM call instead of one per operator.
"""
