"""Prepare text corpora for training language models: extract, filter, deduplicate, score, tokenize and pack.

Operators take a DataFrame with `doc_id` and `text`. Extra columns are ignored regardless of name, and operators
that return documents pass them through unchanged. Null text is treated as empty. Text is never truncated,
so task memory scales with the longest document; otherwise, tasks process data in small batches.
"""
