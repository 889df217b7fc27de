"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames; the query functions beside them
take ``(spark, tables_dir)`` and run an operator over a whole table.
"""
