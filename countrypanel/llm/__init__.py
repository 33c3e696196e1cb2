"""Preparation of training text on Spark: packing, licences, mixing, deduplication, quality, search, URL and
language-model scoring, and main-text extraction. Nothing else in the library depends on this subpackage."""
