"""Column expressions shared by the operators.

Everything here builds ``pyspark.sql.Column`` objects from built-in functions,
so it runs inside the JVM under whole-stage code generation.
"""
