"""Preparation of text corpora for language-model training: filters, deduplication,
decontamination, tokenisation, archives and sharding."""
