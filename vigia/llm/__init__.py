"""Preparation of training text for language models: deduplication, filtering, privacy, tokens."""
