"""Operators that prepare text corpora for training language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Each operator reads only its
documented columns, so other columns may have any name. The rest of the library does not depend on this package.
"""
