"""Operators that prepare text corpora for training language models.

Each module holds one operator with a ``DataFrame -> DataFrame`` interface;
``jobs`` applies them to the tables of a corpus folder. Nothing outside this
subpackage imports it.
"""
