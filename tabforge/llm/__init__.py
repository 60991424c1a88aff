"""Operators for preparing language-model training text: filtering, near-duplicates, tokens and packing."""
