"""Preparing text corpora for language models: cleaning, deduplication, mixing and encoding."""
