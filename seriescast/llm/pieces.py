"""Shared facts about piece models of the byte-pair kind: where a text can be cut before encoding."""

from __future__ import annotations

import re

import sentencepiece

SPACE = "▁"
SEGMENT = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


def splits_at_words(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether no piece of the model spans the start of a run of spaces, or a line feed."""
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return all(len(SEGMENT.findall(p)) == 1 for p in pieces)


def segments(text: str) -> list[str]:
    """The parts of a text that such a model encodes independently of each other, spaces marked.

    Some parts may be empty; they have no tokens.
    """
    if not text:
        return []
    if "  " in text or text[0] == " " or SPACE in text:
        return SEGMENT.findall(SPACE + text.replace(" ", SPACE))
    return (SPACE + text.replace(" ", " " + SPACE).replace("\n", " \n ")).split(" ")
