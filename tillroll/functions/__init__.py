"""Column expressions that use only built-in Spark functions, so no rows are processed in Python.

Expressions generated for many fields are written as SQL strings, because parsing one expression is much faster than
building the same tree from Column calls. The SQL comes from the model's field definitions, never from data.
"""
