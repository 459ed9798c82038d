"""Operators for preparing language-model training text: tokenizing, filtering,
de-duplicating and cleaning documents and web pages."""
