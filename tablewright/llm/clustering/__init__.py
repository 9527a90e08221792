"""Exact k-means over a vector approximation file (Weber, Schek and Blott, 1998)."""

from tablewright.llm.clustering.operator import (
    Clustering,
    VaFile,
    k_means,
    resume_k_means,
)

__all__ = ["Clustering", "VaFile", "k_means", "resume_k_means"]
