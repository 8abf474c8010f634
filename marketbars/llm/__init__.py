"""Operators that prepare text and embeddings for language-model training.

Each module holds one operator and the job that applies it to whole tables.
"""
