"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator, with its own general interface, and a job
``(spark, tables_dir)`` that applies it to a folder of tables with production
settings.
"""
