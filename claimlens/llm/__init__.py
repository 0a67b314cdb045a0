"""Preparing text corpora for language-model training: filters, de-duplication, mixing, sharding and archives."""
