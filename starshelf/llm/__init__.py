"""Corpus preprocessing for LLM training: filtering, deduplication, tokenization and packing."""
