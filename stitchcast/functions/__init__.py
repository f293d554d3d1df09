"""Helpers for building Spark SQL expressions.

Every function takes and returns SQL expression strings that use only built-in functions, for use
with ``selectExpr``, ``where`` or ``F.expr``. Each expression is sent to the JVM in a single call,
which keeps planning fast for wide feature tables.
"""
