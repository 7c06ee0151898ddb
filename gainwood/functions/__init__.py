"""Spark SQL expression builders.

Every function takes SQL expression strings (including bare column names) and returns one, ready for
``selectExpr``, ``where`` or ``functions.expr``. A string is sent to the JVM in a single call, whereas
an equivalent ``Column`` tree takes several calls per operator.
"""
