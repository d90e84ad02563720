"""Training data preparation for language models: filtering, deduplication, mixing and packing.

The package builds on the library's general helpers. Nothing else in the library depends on it.
"""
