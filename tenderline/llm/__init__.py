"""Text preprocessing for language model training: filtering, deduplication, tokenization and sharding.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column, and read no other
columns unless documented. Nothing else in the library depends on this package.
"""
