"""Operators that turn a raw text corpus into training data: quality, deduplication, privacy, mixing and packing."""
