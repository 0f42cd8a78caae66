"""Text corpus preparation for language-model training: filtering, deduplication, tokenization and packaging.

A corpus is a DataFrame with ``doc_id`` (long) and ``text`` columns. Operators ignore all other columns,
regardless of name, and filters pass them through unchanged. Null text is always treated as an empty string.
"""
