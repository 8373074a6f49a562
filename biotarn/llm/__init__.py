"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators select only the columns they
need, so extra columns never collide with internal ones. Nothing else in the library depends on this package.
"""
