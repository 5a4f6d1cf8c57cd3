"""Preparation of text for training language models, on Spark at corpus scale."""
