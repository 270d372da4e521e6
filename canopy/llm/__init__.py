"""Preparing text corpora for language-model training.

Each module holds one operator with its own interface, and a function of
``(spark, tables_dir)`` that applies it to a whole table and reports per row.
"""
