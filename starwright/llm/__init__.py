"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface; ``corpus_queries``
applies them with production settings to whole tables.
"""
