"""Operators that prepare text for language-model training.

Every module holds one operator with a general interface and, beside it, a
query of ``(spark, tables)`` that applies the operator to one whole input
table. The rest of the library does not import this subpackage.
"""
