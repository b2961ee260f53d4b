"""Preparing text corpora for language-model training.

Each module holds one operator on Spark DataFrames and the query that applies
it to the stored tables: copies and near copies, repeated passages, licence
notices, quality and toxicity scores, vector search, tool-call records,
source mixing and sequence packing.
"""
