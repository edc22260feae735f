"""Scalar expression builders.

These take and return Spark SQL strings for use with `selectExpr`, `where` and `F.expr`. Jobs apply
the same expression to dozens or hundreds of columns, and a SQL string needs one JVM call per
column, whereas `Column` objects need several per operator.
"""
