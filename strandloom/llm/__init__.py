"""Prepare text corpora for language-model training: filtering, deduplication, packing and sharding.

Operators take and return DataFrames. ``queries`` applies each to a directory of tables, and ``stages``
wraps five of them as pipeline stages. The rest of strandloom does not depend on this package.
"""
