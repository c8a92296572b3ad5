"""Preparation of text corpora for language-model training.

Each module holds one operator that works on a DataFrame of documents, web
pages or conversations:

- ``quality_rules``: failure bits and measurements per document, with policies
- ``quality_model``: ordinal regression on graded documents
- ``line_dedup``: removal of repeated and nearly repeated lines
- ``near_dedup``: classes of near-duplicate documents
- ``fingerprints``: text sketches that tell which paragraphs changed
- ``language_id``: language from text, markup, address and host
- ``chat_format``: longest logged conversations, rendered for training
- ``mixing``: sampling of sources to target weights
- ``packing``: documents packed into sequences of fixed length
- ``token_counts``: size of documents in tokens
- ``turn_repair``: cheapest repair of conversations with missing, repeated or misplaced turns
- ``manifest``: digests that prove which documents a dataset holds
- ``sharding``: stable assignment of documents to shards

``jobs`` applies them to stored tables.
"""
