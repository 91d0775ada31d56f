"""Operators that prepare text corpora for training language models.

Each module holds one operator over the tables ``documents``, ``pages`` and
``benchmark``; ``jobs`` applies them to a folder of tables.  Nothing else in
the library imports this package.
"""
