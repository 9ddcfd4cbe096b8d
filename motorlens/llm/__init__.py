"""Operators for preparing language-model training data: filtering, deduplication, nearest
neighbours, tokenization, packing and redaction of documents, pages and embeddings."""
