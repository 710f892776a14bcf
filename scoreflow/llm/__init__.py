"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``): quality scores, near and exact duplicates, benchmark leaks, source
mixing, toxicity, secrets, languages, token counts and packed token ids.  ``jobs`` applies them
to the tables of a folder.
"""
