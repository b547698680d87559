"""Text preprocessing for language model training: filtering, deduplication and tokenisation.

The operators take DataFrames of documents with an integer `doc_id` and a `text` column. Nothing
else in the library depends on this package.
"""
