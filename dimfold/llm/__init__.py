"""Operators that prepare text for training language models.

Each module holds one operator and states its method, its bounds and what
it returns for NULL, empty and repeated input.  Text operators are column
functions or ``DataFrame -> DataFrame`` functions, so they run inside any
Spark plan; ``jobs`` applies them to the stored tables.
"""
