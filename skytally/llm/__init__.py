"""Text corpus preparation for LLM training: filtering, deduplication, tokenization and packing."""
