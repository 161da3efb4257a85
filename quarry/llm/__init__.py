"""Operators for preparing language-model training text: filters, deduplication, tokenisation and binary output.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to the
``documents`` and ``pages`` tables of a folder. Nothing else in the library imports this package.
"""
