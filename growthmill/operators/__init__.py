"""Generic DataFrame transformations with no business logic.

The operators are designed for skewed data. Those that cannot rely on partial aggregation run a small sampling job at
call time to detect hot keys; see :mod:`growthmill.operators.skew`.
"""
