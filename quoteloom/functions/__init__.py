"""Column expressions that run in the JVM, independent of the session time zone and locale.

Arguments of type ``str`` are SQL: either a column name or an expression such as ``max(date)``.
"""
