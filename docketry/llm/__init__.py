"""Operators that prepare a large text corpus for training language models.

Nothing else in the library imports this package. ``docketry.llm.queries`` applies each operator to its default table.
"""
