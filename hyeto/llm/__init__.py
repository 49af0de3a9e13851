"""Text corpus preprocessing for language model training.

Each operator takes DataFrames and has a companion ``(spark, data_dir)`` entry point that runs it
with production settings on the ``hyeto.llm.corpus`` tables. Nothing else in the library depends
on this package.
"""
