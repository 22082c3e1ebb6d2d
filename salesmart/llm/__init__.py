"""Text preparation for LLM training: auditing, filtering, deduplication, tokenization, packing."""
