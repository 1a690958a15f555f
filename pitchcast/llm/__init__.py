"""Text corpus preparation for language-model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with ``doc_id`` (an integer) and ``text``. Other columns
never affect the result, regardless of their names. ``queries`` runs the operators on the tables in
a directory.
"""
