"""Operators for preparing text corpora for language-model training.

Each operator takes and returns DataFrames; the functions in :mod:`cohortlens.llm.jobs` apply
them to whole tables of a folder. Nothing else in the library imports this package.
"""
