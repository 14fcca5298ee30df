"""Corpus preparation for language-model training: de-duplication, search, language and licence
identification, source mixing, tokenizing and sharding of document collections."""
