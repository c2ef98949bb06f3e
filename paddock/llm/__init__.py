"""Preparation of training text at scale: encoding, near-duplicate and passage
search, quality rules and models, packing, token files, URL filters and vector search."""
