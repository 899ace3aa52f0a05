"""Corpus preparation for language model training: filtering, deduplication, tokenization and archiving.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator states otherwise, null text is
treated as an empty string. Texts are never truncated, and empty input yields empty output.
"""
