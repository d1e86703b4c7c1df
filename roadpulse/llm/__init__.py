"""Operators that prepare text corpora for language-model training.

Each module holds one operator on a table of documents (or web pages) and one ready-made
job of ``(spark, tables_dir)`` that applies it to a whole table. Nothing else in roadpulse
imports this subpackage.
"""
