"""Preparing text for language-model training: filters, deduplication, mixing, sharding and packing."""
