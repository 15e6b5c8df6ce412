"""Corpus preparation for language model training: filtering, deduplication, scoring and mixing.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- each input row produces one output row, even if it is a duplicate or its ``doc_id`` is null or not unique;
- null text is treated as empty, and texts are never truncated;
- other columns are ignored, or passed through unchanged by filters, regardless of their names;
- empty input produces an empty result with the usual schema.

Tasks process text in bounded chunks, so memory usage scales with the longest text rather than the corpus size.
"""
