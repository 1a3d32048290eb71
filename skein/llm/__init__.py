"""Operators for preparing training corpora: deduplication, filtering, search and packing."""
