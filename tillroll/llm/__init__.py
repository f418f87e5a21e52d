"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator on DataFrames; :mod:`tillroll.llm.jobs` applies
them to a folder of tables (``documents``, ``labels``, ``embeddings`` and
others), and the top-level ``corpus_pipeline`` module chains five of them.
"""
