"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents or web pages; ``jobs`` applies
them to a folder of tables.  Nothing else in the library depends on this package.
"""
