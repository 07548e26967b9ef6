"""Preparing document tables for language-model training.

Each module holds one operator over a table of documents: it takes a DataFrame
and returns one, so operators chain.  Texts are always read whole.
"""
