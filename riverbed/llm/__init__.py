"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames: nearest-neighbour search over
embeddings, chat formatting, language identification, mixing to target
weights, sequence packing, main-text extraction from web pages, quality
classification, URL filtering, learned quality rules, near-duplicate
detection, clustering, personal data and the alignment of tokenizers. ``queries`` applies them to stored tables.
"""
