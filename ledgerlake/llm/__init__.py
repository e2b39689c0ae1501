"""Preparation of text corpora for training: filtering, deduplication, mixing and sharding."""
