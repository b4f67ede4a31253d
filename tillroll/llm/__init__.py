"""Preparing text for training language models: filters, duplicates, search, token files."""
