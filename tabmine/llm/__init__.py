"""Operators that prepare text for training language models, built as Spark jobs."""
