"""Preparation of language-model training text: language, duplicates, quality, licences, personal data, tokens."""
