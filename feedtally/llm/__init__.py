"""Preparing large text corpora for language-model training.

Operators (personal data, web-archive revisits, source mixing, secret scans, near-duplicate texts
and vectors, toxicity, quality models and rules, sequence packing, languages, whitened embeddings,
conversation prefixes), each a function over DataFrames in a module of its own, and ``queries``,
which applies them to stored tables.
"""
