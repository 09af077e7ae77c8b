"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that return documents
pass all other columns through; an output column replaces an input column of the same name. Null
text is treated as empty. Nothing else in Tallyfold depends on this package.
"""
