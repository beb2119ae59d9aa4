"""Prepare text, web pages and embeddings as training data for language models.

Operators take and return DataFrames. Unless documented otherwise, they preserve all input rows and
columns and append their output columns, overwriting any with the same name. Documents have
``doc_id`` and ``text`` columns. Words are delimited by ASCII whitespace.
"""
