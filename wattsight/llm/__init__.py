"""Preparation of text corpora for language-model training: de-duplication, filters, mixing, tokens."""
