"""Preparation of training text for language models.

Each module holds one operator over document tables and, at its end, the job
that applies it to a landed table: ``job(spark, base_dir) -> DataFrame``.
"""
