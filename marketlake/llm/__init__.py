"""Preparing text corpora for language-model training.

Operators take and return DataFrames: personal data, quality rules, repeated passages, a quality
classifier, source mixing, license scans, language identification, near-duplicate groups,
benchmark decontamination and token record files. ``jobs`` applies each to the ``documents``
table of a folder. Nothing else in the library depends on this package.
"""
