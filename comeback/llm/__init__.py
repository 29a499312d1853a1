"""Corpus preparation for language model training: filtering, deduplication, scoring, tokenization and packing.

Operators take a DataFrame with `doc_id` and `text`. Reporting operators return `doc_id` plus their own columns,
while filters and transforms return the input columns, so other input columns cannot cause name collisions.
Nothing else in the library depends on this package.
"""
