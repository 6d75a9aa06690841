"""Preparing text, pages and vectors for training language models.

Each module holds one operation on tables of documents, pages or embeddings
and, below it, the job that applies it to a folder of stored tables.  The
rest of the library does not depend on this subpackage.
"""
