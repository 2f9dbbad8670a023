"""Operators that prepare a text corpus for training language models.

Each operator has its own module and works on DataFrames; ``jobs`` applies them to a data directory.
The rest of the library does not import this package.
"""
