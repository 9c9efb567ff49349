"""Preparation of text corpora for training language models: filtering, deduplication, scanning,
tokenising and packing of very large document tables. Needs nothing from the rest of the library
but its session helpers, and nothing else in the library needs it."""
