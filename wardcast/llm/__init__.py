"""Preparation of text corpora for language-model training: filtering, deduplication, scoring, packing and search."""
