"""Text corpus preprocessing for language model training.

The operators take DataFrames with an integer ``doc_id`` and a ``text`` column. They read only the
columns they reference explicitly, so other columns may have any name. ``queries`` applies each
operator to a directory of tables. Nothing else in the library depends on this package.
"""
