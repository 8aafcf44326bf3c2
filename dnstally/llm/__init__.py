"""Operators that prepare text for training language models: filtering, deduplication,
decontamination, scoring, extraction and tokenisation of a document table."""
