"""Operators that prepare text corpora for training language models.

Each module holds one operator: quality grading, toxicity scoring, document
fingerprints, sequence packing, personal-data detection, source mixing, near
and exact deduplication, repeated-passage removal, language identification,
ranked search, repair of conversations and web archives.
:mod:`hiremap.llm.queries` applies each of them to a ``documents`` table.
"""
