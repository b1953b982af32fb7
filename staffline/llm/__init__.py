"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to the ``documents``,
``pages`` and ``benchmark`` tables of a folder. Nothing outside this subpackage imports it.
"""
