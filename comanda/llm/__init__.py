"""Preparing text corpora for language-model training: archiving, deduplication, filtering, tokenizing, packing and search."""
