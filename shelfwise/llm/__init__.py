"""Preparing text corpora for language-model training: duplicates, leaks, licences,
quality, language, scores, URL rules, token counts and token files."""
