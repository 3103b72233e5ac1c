"""Corpus preparation for language-model training: counting, cleaning, deduplication, mixing, encoding."""
