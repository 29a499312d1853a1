"""Scalar expressions that run in the JVM. Most are SQL strings for use with `selectExpr`, `where` and `expr`."""
