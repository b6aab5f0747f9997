"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and a thin
query function of ``(spark, tables folder)`` that applies it to a whole table.
Texts are handled in Arrow batches with numpy inside Spark tasks; grouping,
joining and counting stay in Spark.
"""
