"""Operators that prepare a text corpus for training a language model.

Each module implements one DataFrame operator. ``jobs`` applies them to the tables in a data directory. Nothing else in
the library imports this subpackage.
"""
