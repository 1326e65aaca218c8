"""Operators that prepare training data for language models.

Each module defines one DataFrame operator, and `queries` applies them to a directory of tables.
Operators select only the columns they need, so extra input columns cannot cause name collisions.
Nothing else in the library depends on this package.
"""
