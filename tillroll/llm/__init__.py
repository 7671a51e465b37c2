"""Operators that turn raw text tables into language-model training data.

Each module holds one operator; ``queries`` applies them to whole tables of
documents and web pages, and ``corpus_pipeline`` at the repository top chains
five of them into one cleaning job.
"""
