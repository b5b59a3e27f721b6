"""Encoding and decoding with a piece model of the byte-pair kind, without the model's own library loop.

In a byte-pair encoding every prefix of a text has exactly one last token.  An automaton finds
all tokens that end at a position; the right one is that which can stand next to the last token
of the prefix before it, a test on two tokens only.  The table of last tokens is filled from left
to right and the ids are read from it backwards.  Texts are encoded word by word, and a task
remembers the words it has seen.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from itertools import groupby

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.llm.pieces import SPACE, segments, splits_at_words
from seriescast.llm.textbatch import slices

BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


class PieceCodec(dict):
    """Encodes and decodes with a piece model; as a mapping, the packed ids of the words seen so far."""

    def __init__(self, model_file: str, cache_size: int = 500_000) -> None:
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if not splits_at_words(model):
            raise ValueError(f"pieces of {model_file} span several words, so texts can't be encoded by word")
        self.begin, self.end, self.unknown = model.bos_id(), model.eos_id(), model.unk_id()
        self.cache_size = cache_size
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids: dict[int, int] = {}
        self.surface: list[bytes] = []
        self.pairs: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(BYTE_PIECE.fullmatch(piece)[1], 16)
                self.byte_ids[value] = i
                self.surface.append(bytes([value]))
            elif model.is_control(i):
                self.surface.append(b"")
            elif i == self.unknown:
                self.surface.append(" ⁇ ".encode())
            else:
                self.surface.append(piece.replace(SPACE, " ").encode())
                self.ids[piece], self.scores[piece] = i, model.get_score(i)
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.raw = set(self.byte_ids.values())

    def _merged(self, text: str) -> list[str]:
        """Join the best-scored neighbours, leftmost first, until none can be joined."""
        parts = list(text)
        while True:
            joined = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not joined:
                return parts
            at = min(joined)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _compatible(self, left: str, right: str) -> bool:
        """Whether ``right`` can follow ``left`` (empty: the start) without the two being cut differently."""
        if len(self.pairs) >= self.cache_size:
            self.pairs.clear()
        fits = self.pairs[left, right] = self._merged(left + right) == ([left, right] if left else [right])
        return fits

    def __missing__(self, word: str) -> bytes:
        pairs, found = self.pairs, -1
        last = ["", *word]  # the last token of each prefix; a character that no token ends with stands alone
        for end, token in self.automaton.iter(word):
            if end != found:
                before = last[end + 1 - len(token)]
                fits = pairs.get((before, token))
                if fits or fits is None and self._compatible(before, token):
                    last[end + 1], found = token, end
        ids: list[int] = []
        end = len(word)
        while end:
            token = last[end]
            if token in self.ids:
                ids.append(self.ids[token])
            elif self.byte_ids:
                ids.extend(self.byte_ids[b] for b in reversed(token.encode()))
            else:
                ids.append(self.unknown)
            end -= len(token)
        ids.reverse()
        packed = self[word] = array("I", ids).tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` between the begin and end ids, as unsigned 32-bit integers."""
        if len(self) > self.cache_size:
            self.clear()
        ids = b"".join(map(self.__getitem__, segments(text)))
        return array("I", [self.begin]).tobytes() + ids + array("I", [self.end]).tobytes()

    def decode(self, ids: bytes) -> str:
        """The text of packed ids: spaces restored, the added first space removed, broken bytes replaced."""
        numbers = array("I", ids)
        inner = numbers[1:-1]
        try:
            if inner.count(self.begin) or inner.count(self.end):
                raise ValueError("control ids inside a text separate the bytes around them")
            text = b"".join(map(self.surface.__getitem__, numbers)).decode()
        except ValueError:
            text = "".join(
                self._decode_bytes(part) if raw else part.decode()
                for raw, group in groupby(numbers, self.raw.__contains__)
                for part in [b"".join(map(self.surface.__getitem__, group))]
            )
        first = next((i for i in numbers if self.surface[i]), None)
        return text if first in self.raw or first == self.unknown else text.removeprefix(" ")

    @staticmethod
    def _decode_bytes(part: bytes) -> str:
        """Every byte that is not part of a whole character becomes one replacement character."""
        text = part.decode(errors="surrogateescape")
        return "".join("\ufffd" if "\udc80" <= c <= "\udcff" else c for c in text)


def encode_and_decode(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True
) -> DataFrame:
    """Ids of every text under the piece model at ``model_file``, and the text that they decode to.

    Returns the id, ``n_tokens`` (begin and end ids included), ``ids`` (binary, unsigned
    little-endian 32-bit integers), ``decoded``, and the SHA-256 of both, ``ids_sha256`` and
    ``decoded_sha256``; with ``keep_ids`` false only the digests leave the task.  Null and empty
    texts have the begin and end ids only and decode to an empty text; repeated rows stay; other
    columns are left out.  The file must exist on every executor.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_file)
        for batch in slices(batches, "text"):
            ids = [codec.encode(t or "") for t in batch.column("text").to_pylist()]
            texts = [codec.decode(x) for x in ids]
            columns = {
                "id": batch.column("id"),
                "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                "decoded_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts]),
            }
            if keep_ids:
                columns |= {"ids": pa.array(ids, pa.binary()), "decoded": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shape = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    coded = rows.mapInArrow(code, shape + ", ids binary, decoded string" * keep_ids)
    return coded.withColumnRenamed("id", id_col)
