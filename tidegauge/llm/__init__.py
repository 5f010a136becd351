"""Operators that turn a text corpus into training data for language models.

``language``         language identification with hierarchical linear SVMs
``url_filter``       URL allowlists and blocklists backed by a memory-mapped array of digests
``toxicity``         calibrated gradient-boosted trees over lexicon and style features
``near_duplicates``  near-duplicate clustering with circulant MinHash
``substrings``       substring deduplication with suffix automata
``decontamination``  benchmark contamination detection with q-gram filtering and banded alignment
``fingerprints``     mergeable bottom-k sketches
``chat``             chat templates with round-trip validation
``bpe``              byte-level BPE encoding and decoding
``records``          token IDs in checksummed binary records with an offset index

Nothing else in the library imports this subpackage.
"""
