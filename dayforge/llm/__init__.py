"""Corpus preparation: cleaning, deduplicating, filtering and mixing text for language-model training."""
