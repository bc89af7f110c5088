"""Text corpus preprocessing for language-model training.

The operators take DataFrames of documents with an integer ``doc_id`` and a string ``text``. Nothing else in
the library depends on this package.
"""
