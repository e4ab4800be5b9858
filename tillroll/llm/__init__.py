"""Prepare a text corpus for language model training: extract, filter, deduplicate, decontaminate and pack.

Operators select only the columns they need, so extra input columns never cause name collisions. Null text is treated
as empty. Row-level operators return one row per input row. Cross-document operators identify documents by `doc_id`,
following the rules of `corpus.deduplicate_documents`.
"""
