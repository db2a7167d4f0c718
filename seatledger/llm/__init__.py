"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with ``doc_id`` (long) and ``text`` columns. Nothing else in the library depends
on this package. See its README for the operators and how each behaves at scale.
"""
