"""Operators for preparing text corpora: deduplication, filtering, mixing, tokenizing and chat formatting."""
