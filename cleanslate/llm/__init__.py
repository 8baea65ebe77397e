"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents and returns a DataFrame.  `jobs` applies them
to the `documents` table of a folder with production settings.
"""
