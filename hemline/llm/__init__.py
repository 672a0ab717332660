"""Operators that turn a raw text corpus into training data for language models.

Operators take and return DataFrames. Unless documented otherwise, they preserve all input columns regardless of name,
and an added column replaces any existing column of the same name. Nothing else in the library depends on this package.
"""
