"""Corpus preparation for language-model training: text, URL, vector and packing jobs.

Every operator takes a DataFrame and column names, and returns a DataFrame; the
thin functions of :mod:`cohortkit.llm.jobs` apply them to the tables of a corpus.
"""
