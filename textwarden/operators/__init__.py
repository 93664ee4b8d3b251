"""Corpus-agnostic DataFrame operators."""
