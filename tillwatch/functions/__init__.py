"""Column expressions using Spark built-in functions: strict parsing, UTC time, distance and row IDs.

Arguments typed `str` are column names or SQL expressions. Each function passes its expression to Spark as a single
SQL string, because streaming jobs rebuild their plans for every micro-batch and each separate Column
operation costs a dozen calls into the JVM.
"""
