"""Operators that turn raw documents, pages and conversations into training data.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables of a folder. Nothing else in the package depends on this subpackage.
"""
