"""Preparation of text corpora for language-model training: quality rules, duplicate removal,
extraction, scoring, mixing, token counts and vector search."""
