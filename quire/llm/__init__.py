"""Operators that prepare text corpora for language-model training.

Every operator takes a table of documents with at least ``doc_id`` (unique, never null) and
``text`` (null reads as empty) and ignores all other columns unless it says so.
"""
