"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; :mod:`postweave.llm.jobs` applies them to the
tables of a folder.
"""
