"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface, and the query
that applies it to a stored table.
"""
