"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (or conversations);
``queries`` applies them to the tables of a data folder. Nothing else in the
library depends on this subpackage.
"""
