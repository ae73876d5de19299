"""Preparation of text corpora for language-model training: filtering,
de-duplication, redaction, decontamination, tokenization and token files."""
