"""Operators that prepare text for training language models: quality and
toxicity scoring, near-duplicate and benchmark-leak detection, main-text
extraction, archives, chat formatting, token counts, packing and vector search."""
