"""Preparing text corpora for language-model training: quality and URL
filters, personal data, de-duplication, decontamination, scoring, mixing,
vector search and token files."""
