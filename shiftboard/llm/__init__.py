"""Operators that turn a document corpus into training data.

Each module holds one operator with its own interface and a ``*_job`` function
that applies it to a folder of tables.
"""
