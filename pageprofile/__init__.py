"""Structural page types of a web encyclopedia crawl, computed with Spark.

From stored listing and article HTML the library harvests URL manifests,
extracts per-page features, merges them into a keyed feature store, and
clusters the cleaned features with k-means to report labelled page types,
together with the run metrics of the crawl.  See :mod:`pageprofile.jobs`.
"""
