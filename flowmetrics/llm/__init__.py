"""Preparing text for language-model training: extraction, cleaning, deduplication, packing."""
