"""Column expressions: time parsing, host-list expansion and label normalisation.

Every function returns a ``Column`` built from Spark's own SQL functions, so
it runs inside whole-stage code generation with no Python in the data path.
"""
