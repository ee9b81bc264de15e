"""Text corpus preparation for language-model training: filtering, deduplication, tokenization and archives.

Operators take a DataFrame with ``doc_id`` and ``text`` and read no other columns unless documented.
"""
