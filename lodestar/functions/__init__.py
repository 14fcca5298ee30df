"""Column expressions shared by the analyses.

Every helper returns a ``Column`` built from Spark's own functions, so it runs in
the JVM under whole-stage code generation and never calls back into Python.
"""
