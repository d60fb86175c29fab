"""Load the vocabulary of a pretrained SentencePiece model."""

import os
from dataclasses import dataclass
from math import log
from typing import Literal

import sentencepiece

SPACE_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. Text pieces use ``SPACE_MARKER`` for spaces; byte pieces have the form ``<0x0A>``."""

    spelling: str
    log_score: float = 0.0
    kind: Literal["text", "byte", "unknown", "control"] = "text"


def read_pieces(model_file: str | None = None) -> list[Piece]:
    """Read a model's pieces in id order. Defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    A unigram model's scores are log probabilities. A BPE model stores negated merge ranks instead, which are
    integers; these are converted to log probabilities using Zipf's law.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)

    def get_kind(piece_id: int) -> str:
        if model.is_control(piece_id) or model.is_unused(piece_id):
            return "control"
        return (
            "byte"
            if model.is_byte(piece_id)
            else "unknown" if model.is_unknown(piece_id) else "text"
        )

    kinds = [get_kind(piece_id) for piece_id in range(model.get_piece_size())]
    scores = {
        piece_id: model.get_score(piece_id)
        for piece_id, kind in enumerate(kinds)
        if kind == "text"
    }
    if all(score.is_integer() for score in scores.values()):
        ranked_ids = sorted(scores, key=scores.get, reverse=True)
        harmonic_sum = sum(1 / rank for rank in range(1, len(ranked_ids) + 1))
        scores = {
            piece_id: -log(rank * harmonic_sum)
            for rank, piece_id in enumerate(ranked_ids, 1)
        }
    return [
        Piece(model.id_to_piece(piece_id), scores.get(piece_id, 0.0), kind)
        for piece_id, kind in enumerate(kinds)
    ]
