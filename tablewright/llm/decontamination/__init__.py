"""Detection and removal of benchmark contamination in training text."""

from tablewright.llm.decontamination.operator import decontaminate, find_contamination

__all__ = ["decontaminate", "find_contamination"]
