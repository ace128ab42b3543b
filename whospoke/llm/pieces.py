"""Vocabulary of a SentencePiece model file, and the units that its pieces never span."""

from __future__ import annotations

import os
import re
from typing import NamedTuple

SPACE = "▁"  # how pieces write a space
MODEL = "piece_bpe_32k.model"

# Runs of spaces with the word behind them, line ends, and a literal SPACE character.
UNITS = re.compile(f"\n| +[^ \n{SPACE}]*|[^ \n{SPACE}]+|{SPACE}").findall

# Encoded units that a worker remembers; at the bound it forgets all and starts anew.
REMEMBERED = 600_000


class Vocabulary(NamedTuple):
    """Piece ids and scores, the ids of the 256 byte pieces, and every id's bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surface: list[bytes]


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def load(model_file: str) -> Vocabulary:
    """Read a model with byte fallback whose pieces hold spaces only at their start and no line ends."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids, scores, byte_ids, surface = {}, {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            surface.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            surface.append(b"")
        else:
            if "\n" in piece or SPACE in piece.lstrip(SPACE):
                raise ValueError(f"piece {piece!r} spans words; texts can't be cut into units")
            ids[piece], scores[piece] = i, model.get_score(i)
            surface.append(piece.replace(SPACE, " ").encode())
    if not all(byte_ids):
        raise ValueError("the model has no byte fallback")
    return Vocabulary(ids, scores, byte_ids, surface)
