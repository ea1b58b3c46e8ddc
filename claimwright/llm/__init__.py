"""Operators that preprocess a text corpus for language model training.

They take a DataFrame of documents with an integer `doc_id` column and a `text` column. Nothing else
in the library depends on this package.
"""
