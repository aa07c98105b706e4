"""Domain-agnostic DataFrame operators for deduplication, merging, history, sequences and graphs."""
