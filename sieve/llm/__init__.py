"""Preparation of text corpora for model training: filtering, deduplication, mixing, tokens."""
