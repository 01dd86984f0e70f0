"""Preparation of text corpora for model training: filtering, deduplication, decontamination and mixing."""
