"""Corpus preparation for language model training: extraction, filtering, deduplication, mixing and tokenization.

The rest of the library never imports this package, so it can be left out of a deployment.
"""
