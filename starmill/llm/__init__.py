"""Operators that prepare a text corpus for language-model training: filtering, deduplication, tokenization, packing.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, an operator
returns one row per input row with its results as added columns, which replace input columns of the same name.
Nothing else in the library depends on this package.
"""
