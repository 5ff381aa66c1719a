"""Preparing text for language-model training: filtering, deduplication, formatting, packing and token files."""
