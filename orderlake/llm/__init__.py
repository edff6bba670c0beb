"""Operators that prepare a text corpus for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and any
further columns); ``jobs`` applies them to a folder of tables. Nothing else in the library
imports this package.
"""
