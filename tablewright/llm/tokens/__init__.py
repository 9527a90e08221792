"""WordPiece token counting and token id encoding, using the vocabularies of public tokenizers."""

from tablewright.llm.tokens.counts import count_tokens
from tablewright.llm.tokens.vocabulary import PieceVocabulary, tokenizer_file

__all__ = ["PieceVocabulary", "count_tokens", "tokenizer_file"]
