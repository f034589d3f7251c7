"""Operators that prepare training data for language models: filters, deduplication, packing."""
