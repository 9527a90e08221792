"""Exact Jaccard self-join on word shingles, and near-duplicate grouping built on it."""

from tablewright.llm.similarity.operator import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from tablewright.llm.similarity.shingles import Similarity

__all__ = [
    "Similarity",
    "drop_near_duplicates",
    "jaccard_join",
    "near_duplicate_groups",
]
