"""Prepare text corpora for language model training: filter, deduplicate, score, mix and pack."""
