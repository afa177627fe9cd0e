"""Prepare a text corpus for training language models: extract, identify, filter, deduplicate, mix and encode it.

Operators take and return DataFrames. They read only their documented columns, so other columns may
have any names. Nothing else in the library depends on this package.
"""
