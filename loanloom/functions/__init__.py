"""Builders for scalar and aggregate Spark SQL expression strings.

Each function takes SQL expressions and returns one, for use in ``selectExpr``, ``where`` or ``expr``. An expression
is sent to the JVM in a single call regardless of its length, which keeps wide, generated projections cheap to build.
"""
