"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that pass input columns through
overwrite any that share a name with an output column and preserve the rest. Nothing else in the library depends on
this package.
"""
