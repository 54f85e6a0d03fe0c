"""Operators for preparing text corpora for language-model training.

Each module holds one operator on DataFrames and a thin job of
``(spark, folder)`` that applies it to the tables of a folder.
"""
