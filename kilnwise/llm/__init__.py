"""Preparation of text corpora for language-model training.

Each module holds one operator over a ``documents``-like table (doc_id, text,
lang, source, n_chars) or a ``pages``-like one (page_id, url, html). All take
DataFrames and return DataFrames; the other packages do not depend on this one.
"""
