"""Preparing text corpora for model training: filtering, deduplication, redaction, mixing, packing.

Every operator takes and returns DataFrames and stands on its own; the
module of each also holds the function that runs it over the ``documents``
(or ``embeddings``) table of a folder.
"""
