"""Prepare text corpora for language model training: filtering, search, tokenization, archives."""
