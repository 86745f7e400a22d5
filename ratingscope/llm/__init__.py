"""Operators for preparing text and vectors as training data for language models.

Each module holds one operator with a general interface; :mod:`ratingscope.llm.queries` applies them
to whole tables.  Nothing outside this package depends on it.
"""
