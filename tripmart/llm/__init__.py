"""Operators for preparing language-model training data at scale.

Each module holds one operator over Spark DataFrames; ``queries`` applies them
to the delivered tables.  Nothing else in the library depends on this package.
"""
