"""Text corpus preparation for LLM training: extraction, filtering, deduplication, search, mixing and packing."""
