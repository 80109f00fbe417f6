"""Corpus preparation for language-model training: filters, scoring, near-duplicates, packing, search."""
