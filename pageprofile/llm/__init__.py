"""Preparing text corpora for language-model training: filtering, deduplication, packing and scoring.

Each module holds one operator that takes and returns DataFrames;
:mod:`pageprofile.llm.queries` applies them to a folder of corpus tables.
"""
