"""Select documents similar to a target corpus (Xie et al., "Data Selection via Importance Resampling", 2023)."""

from tablewright.llm.resampling.features import NgramFeatures
from tablewright.llm.resampling.operator import (
    ImportanceModel,
    rank_by_importance,
    resample,
)

__all__ = ["ImportanceModel", "NgramFeatures", "rank_by_importance", "resample"]
