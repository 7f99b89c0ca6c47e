"""Operators that turn a corpus of documents into training data for language models.

Text operators take a DataFrame with an integer ``doc_id`` and a ``text``; search operators take one
with an integer ``vec_id`` and an ``embedding``. Other columns may have any name. Nothing else in
the library depends on this package.
"""
