"""Operators for preparing language-model training text at corpus scale.

Every operator takes and returns Spark DataFrames; ``jobs`` holds one function
of ``(spark, data_dir)`` per job. Nothing outside this folder imports it.
"""
