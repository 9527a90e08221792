"""Approximate nearest neighbour search using an inverted multi-index (Babenko and Lempitsky, 2012)."""

from tablewright.llm.neighbours.index import MultiIndex, VectorIndex, recall

__all__ = ["MultiIndex", "VectorIndex", "recall"]
