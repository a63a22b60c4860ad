"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. See `documents` for how all operators handle
null ids, duplicate rows and extra columns.
"""
