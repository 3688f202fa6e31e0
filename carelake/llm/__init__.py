"""Operators that prepare text for training language models: deduplication, filters, tokens, shards."""
