"""Text corpus preprocessing for language model training.

Every operator takes and returns DataFrames. Nothing else in the library depends on this package.

================  ==========================================================================
``archive``       Content-addressed storage of WARC records; ``warc`` defines the format
``html_text``     Main text extraction from web pages using text-to-tag ratios
``quality``       Quality rules and robust outlier detection per language and source
``line_dedup``    Cross-document line deduplication using leveled sorted runs of line hashes
``jaccard``       Near-duplicate document detection using MinHash with Bayesian pruning
``cap_filters``   Near-duplicate embedding detection using spherical-cap filters
``secret_scan``   Credential detection in text using a trigram index
``bpe``           BPE encoding by tree concatenation, and decoding
``packing``       Training sequence packing with a fixed source mixture
``sharding``      Equal-size sharding using histogram sort
================  ==========================================================================
"""
