"""Operators that prepare text for training language models, each distributed over Spark tasks."""
