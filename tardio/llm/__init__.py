"""Operators that clean, deduplicate and format text corpora for language-model training."""
