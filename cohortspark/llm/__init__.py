"""Preparing text corpora for language-model training: archiving, filtering, deduplicating, tokenising and packing.

Operators read their inputs by column name (``doc_id`` and ``text``; ``page_id``, ``url`` and ``html``; ``vec_id``
and ``embedding``). Extra columns never affect them, regardless of their names.
"""

from cohortspark.batches import register_pickle_by_value

register_pickle_by_value(__name__)
