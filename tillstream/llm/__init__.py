"""Preparing text for language-model training: cleaning, scoring, tokenising and sharding documents."""
