"""Text corpus preparation for language model training: filtering, deduplication, formatting and packing."""
