"""Text corpus preprocessing for language model training.

The operators take DataFrames with the columns ``doc_id`` and ``text``; ``queries`` applies them to
a data directory. Nothing else in the library depends on this package.
"""
