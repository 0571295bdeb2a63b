"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: a ``DataFrame -> DataFrame`` function with its own parameters, and a job
``(spark, base) -> DataFrame`` that applies it to a landed table.
"""
