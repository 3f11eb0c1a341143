"""Preparing text collections for language-model training, as Spark jobs.

Each module holds one operator: chat formatting, language identification,
quality scoring, HTML rendering, source mixing, document fingerprints,
removal of personal data, benchmark decontamination, language-model scoring
and the near-duplicate join. ``queries`` applies them to a folder of tables.
"""
