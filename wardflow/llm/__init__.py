"""Operators that prepare text corpora for language-model training.

Each module holds one operator: language identification, URL rules, document
fingerprints, nearest neighbours, sequence packing, quality and toxicity scoring,
byte-pair encoding, near-duplicate removal and main-text extraction. They take and
return DataFrames (or columns), so they combine with any other Spark job. Nothing
outside this subpackage imports it.
"""
