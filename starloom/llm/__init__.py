"""Preparation of text corpora for language-model training: counting, filtering, deduplicating,
mixing, sharding, formatting and packing documents. Nothing else in the library depends on it."""
