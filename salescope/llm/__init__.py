"""Preparation of training text: cleaning, deduplication, token counts and encoding.

Every operator takes a DataFrame and column names and returns a new DataFrame
holding only the columns its docstring lists, so further input columns, whatever
their names, never clash. ``queries`` applies each operator to the stored tables.
"""
