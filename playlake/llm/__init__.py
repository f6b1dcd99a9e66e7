"""Operators for preparing language-model training text: filters, language
identification, near-duplicates, archives, tokenisation, packing and scoring."""
