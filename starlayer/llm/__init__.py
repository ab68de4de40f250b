"""Operators that clean, deduplicate, score and tokenize text corpora for model training."""
