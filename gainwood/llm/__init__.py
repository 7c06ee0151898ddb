"""Operators that turn a web crawl into training data for language models.

They take documents as a DataFrame with ``doc_id`` and ``text``, and some also require ``lang`` or
``source``. Null values and duplicate rows are allowed. Extra columns pass through unchanged, unless
they share a name with one of the operator's output columns, in which case they are overwritten.
"""
