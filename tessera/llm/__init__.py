"""Preparation of language-model training text: deduplication, language, tokens, mixing, search.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to
the tables of a data folder.  Operators read only the columns they are told to read, so
other columns may have any name.
"""
