"""Column expressions and parameter arithmetic shared by the operators.

Everything here builds built-in Spark expressions (JVM side, inside
whole-stage codegen) or computes query constants from the caller's
parameters on the Spark driver; no data passes through Python.
"""
