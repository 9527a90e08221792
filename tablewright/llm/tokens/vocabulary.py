"""Load tokenizer files. Only the driver reads them; their contents are broadcast to executors."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Byte-level vocabularies map these bytes to the same code points, and all others to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100))


def tokenizer_file(name: str = DEFAULT_TOKENIZER, folder: str | None = None) -> str:
    """Return the path to a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Pass the tokenizer's path, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(folder, name)


def byte_level_ids(definition: dict) -> dict[bytes, int]:
    """Map token bytes to token ids for a byte-level ``tokenizers`` definition, excluding added tokens."""
    added_tokens = {token["content"] for token in definition["added_tokens"]}
    vocab = definition["model"]["vocab"]
    return {
        token.translate(_CHAR_TO_BYTE).encode("latin-1"): vocab[token]
        for token in vocab.keys() - added_tokens
    }


@dataclass(frozen=True)
class PieceVocabulary:
    """A vocabulary of word-initial and continuation pieces, stored as UTF-8 bytes."""

    opening: frozenset[bytes]
    continuing: frozenset[bytes]

    @classmethod
    def of_word_pieces(
        cls, pieces: Iterable[str], prefix: str = "##"
    ) -> PieceVocabulary:
        """Build a vocabulary from WordPiece notation, where continuation pieces start with ``prefix``."""
        pieces = set(pieces)
        word_initial = frozenset(
            piece.encode() for piece in pieces if not piece.startswith(prefix)
        )
        return cls(
            word_initial,
            frozenset(
                piece[len(prefix) :].encode()
                for piece in pieces
                if piece.startswith(prefix)
            ),
        )

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        """Load a WordPiece vocabulary with one piece per line, or a byte-level tokenizer's ``.json`` file.

        For byte-level tokenizers, single bytes and tokens with a leading space are word-initial, so no word is unknown.
        """
        content = Path(path).read_text(encoding="utf-8")
        if not path.endswith(".json"):
            return cls.of_word_pieces(content.split("\n"))
        tokens = byte_level_ids(json.loads(content))
        word_initial = frozenset(
            token.removeprefix(b" ")
            for token in tokens
            if token.startswith(b" ") or len(token) == 1
        )
        return cls(
            word_initial,
            frozenset(token for token in tokens if not token.startswith(b" ")),
        )
