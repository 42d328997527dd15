"""Readers: stored and landed posts, raw JSON-line feeds, keyword and lexicon
configuration tables."""
