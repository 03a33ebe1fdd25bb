"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``,
``text``, ``lang``, ``source``); ``corpus_queries`` applies them to the tables
of a folder.
"""
