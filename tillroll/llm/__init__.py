"""Preparation of text corpora for training language models: filtering, de-duplication,
decontamination, scoring and packing of a ``documents`` table."""
