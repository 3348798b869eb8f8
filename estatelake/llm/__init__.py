"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and a thin job
``job(spark, source_dir)`` that applies it to the landed tables.
"""
