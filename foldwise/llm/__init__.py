"""Operators that turn web pages and raw documents into training data for language models.

Each operator takes DataFrames and selects only the columns it needs, so other input columns never
collide with its internal ones. ``queries`` applies the operators to a directory of tables. Nothing
else in foldwise imports this subpackage.
"""
