"""Pack tokenised documents into fixed-length training sequences."""

from tablewright.llm.packing.decreasing import as_matrix, pack_matrices, write_matrices
from tablewright.llm.packing.online import pack_online
from tablewright.llm.packing.pieces import SequenceFormat

__all__ = [
    "SequenceFormat",
    "as_matrix",
    "pack_matrices",
    "pack_online",
    "write_matrices",
]
