"""Text corpus preparation for language models: filtering, deduplication, mixing and tokenization.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Every operator
treats null text as empty, returns an empty result for an empty corpus, and accepts extra columns
with any name. Nothing else in the library depends on this package.
"""
