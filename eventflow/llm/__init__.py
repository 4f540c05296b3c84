"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and the job that applies it to
a folder of tables. Nothing else in the package imports this subpackage.
"""
