"""Preparing documents for language-model training: mixing, de-duplication, scoring and privacy."""
