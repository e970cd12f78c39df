"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames; :mod:`lakefolio.llm.jobs` applies
them to the corpus tables. Nothing else in the library depends on this package.
"""
