"""Operators that prepare a text corpus for training a language model.

A document table has an integer ``doc_id`` and a ``text`` column. All other columns pass through.
If an operator adds a column with the same name as an input column, it overwrites that column.
"""
