"""Operators that turn a corpus of documents into training data for language models.

``language``         language identification using prediction by partial matching (PPM)
``minhash``          near-duplicate text detection using b-bit MinHash
``embedding_dedup``  near-duplicate embedding detection using cross-polytope LSH
``fingerprints``     I-Match fingerprints
``licenses``         licence name and notice detection using a positional index of rare words
``personal_data``    PII detection using weak supervision
``secret_scan``      credential scanning using a keyword prefilter, anchored patterns and checksums
``toxicity``         toxic clause detection using a weighted finite-state grammar
``mixing``           source mixing to target weights using entropy balancing
``bpe``              BPE encoding and decoding, with long texts encoded in parallel
``queries``          a query for each operator, ready to run on a directory of Parquet tables

Operators that add columns overwrite existing columns of the same name and preserve all others.
Nothing else in the library depends on this package.
"""
