"""Prepare text corpora for training language models: extract, filter, deduplicate, tokenize, pack.

Documents have `doc_id` and `text` columns; web pages have `page_id`, `url` and `html`. All operators
on them follow these conventions (see `vectors.whitening` for embeddings):

- Null text is treated as empty, and text is never truncated on read.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored, regardless of their names and values.
- Operators that evaluate each text independently return one row per input row, duplicates included.
  Cross-document operators first apply `tables.deduplicate_by_id`, which drops rows with a null id
  and collapses rows that share an id into one document with the maximum text value.
"""
