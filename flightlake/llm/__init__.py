"""Operators that prepare text, vectors and conversations for training language models.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to whole tables and returns short, checkable results.
"""
