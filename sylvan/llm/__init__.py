"""Preparation of text, vector and web tables for language-model training, as Spark jobs.

Each module holds one operator on DataFrames and one job taking ``(spark, root)``, where
``root`` is the folder that holds ``documents.parquet``, ``embeddings.parquet`` and
``pages.parquet``.
"""
