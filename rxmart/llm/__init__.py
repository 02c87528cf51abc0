"""Operators that prepare training text: filtering, deduplication, labelling, tokenising and packing."""
