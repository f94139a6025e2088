"""Operators for preparing text corpora: deduplication, filtering, scoring, packing and token storage."""
