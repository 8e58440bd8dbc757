"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Scoring
operators return a separate narrow table, so other input columns cannot collide with result columns.
Filtering operators return the input columns unchanged.
"""

from matchlake.session import register_pickle_by_value

register_pickle_by_value(__name__)
