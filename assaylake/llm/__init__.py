"""Prepare LLM training data from a raw text corpus: extraction, filtering, deduplication and tokenization.

Operators take a DataFrame with `doc_id` and `text` columns. Those that return documents preserve any extra columns,
but overwrite any whose name matches an output column. Nothing else in the library depends on this package.
"""
