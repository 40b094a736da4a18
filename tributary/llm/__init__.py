"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents: quality scoring,
benchmark decontamination, near and exact deduplication, toxicity scoring,
detection of personal data, source mixing, token files, sharding, token counts,
an audit of filters and whitening of embeddings. ``queries`` applies them to stored tables.
"""
