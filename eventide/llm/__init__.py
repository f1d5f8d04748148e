"""Operators for preparing text corpora: fingerprints, quality grading, URL
filters, source mixing, vector search, tokenizing, chat formatting, licence
notices and near-duplicate groups. ``jobs`` applies them to table folders."""
