"""Packing of tokenized texts into as few training sequences of a fixed length as possible.

Texts are cut only if they exceed a sequence.  Pieces are dealt into groups of bounded size that are
packed side by side.  Each group starts from best-fit packing; a local search then moves a
piece, or exchanges it for one or two smaller ones, from the emptiest sequence into fuller ones.  Every
such step raises the sum of squared fills, until a sequence runs empty and is saved.
"""

from __future__ import annotations

import math
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seriescast.llm.staging import staged
from seriescast.llm.textbatch import slices

GROUP = 4096
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
LATIN = "\u0370"  # the first character after the Latin letters and the marks that go on them


class WordIds(dict):
    """Packed ids by word, for tokenizers that drop white space: each word is encoded once and remembered.

    Words are first taken apart as the tokenizer does, after which far fewer differ.  That is done for Latin
    script, where lower case is the same for every character on its own; other words are encoded as they are.
    """

    def __init__(self, tokenizer_file: str, cache_bytes: int = 256 << 20) -> None:
        super().__init__()
        self.tokenizer, self.cache_bytes, self.held = Tokenizer.from_file(tokenizer_file), cache_bytes, 0
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        probe = "a b\nc"
        apart = [i for part in re.split("[ \n]", probe) for i in self.ids(part)]
        if self.ids(probe) != apart:
            raise ValueError(f"{tokenizer_file} keeps white space, so texts can't be encoded by word")
        samples = "It's WE'LL--'re x2y34 _a_b ''S caf\u00c9e\u0301 \u00b2\u00bd..."
        self.by_part = all(self.ids(w) == [i for part in self.parts(w) for i in self.ids(part)] for w in samples.split(" "))

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def parts(self, word: str) -> list[str]:
        """The runs of letters, single digits and runs of marks that are encoded one by one."""
        low = word.lower()
        if low.isalpha():
            return [low]
        if any(token in low for token in self.special):
            return [word]
        return PARTS.findall(unicodedata.normalize("NFC", word).lower())

    def __missing__(self, word: str) -> bytes:
        parts = self.parts(word) if self.by_part and (word.isascii() or max(word) < LATIN) else [word]
        if parts == [word]:
            packed = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        else:
            packed = b"".join([self[part] for part in parts])
        self[word] = packed
        self.held += len(word) + len(packed) + 150  # two objects and their place in the table
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as unsigned 32-bit integers."""
        if self.held > self.cache_bytes:
            self.clear()
            self.held = 0
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    """The words known to this worker process, which one task leaves to the next."""
    return WordIds(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, length: int) -> DataFrame:
    """The pieces of every text (``id``, ``text``): number, start, length and CRC-32 of the packed ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(tokenizer_file), array("I", [end_id]).tobytes()
        for batch in slices(batches, "text"):
            rows = []
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                ids = words.encode(text or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[start : start + 4 * length]
                    rows.append((key, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            kinds = [batch.schema.field("id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each size: largest first, each into the fullest bin that has room."""
    bins = np.empty(len(sizes), dtype=np.int64)
    by_room: dict[int, list[int]] = {}
    rooms, used = 0, 0  # bit r is set while a bin with room r exists
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen, used = capacity, used, used + 1
        bins[i] = chosen
        if room > size:
            by_room.setdefault(room - size, []).append(chosen)
            rooms |= 1 << (room - size)
    return bins


def _smallest_pair(size: int, small: np.ndarray, sizes: np.ndarray, bins: np.ndarray, room: np.ndarray) -> np.ndarray | None:
    """Of all pairs within a bin that are smaller than ``size`` and free enough room for it, the smallest one."""
    small = small[np.lexsort((-sizes[small], bins[small]))]
    # A third piece of the same size in a bin adds no pair; so a bin has few pieces left, whatever their number.
    third = np.zeros(len(small), dtype=bool)
    third[2:] = (sizes[small[2:]] == sizes[small[:-2]]) & (bins[small[2:]] == bins[small[:-2]])
    small = small[~third]
    best, least = None, size
    for apart in range(1, len(small)):
        a, b = small[:-apart], small[apart:]
        same = bins[a] == bins[b]
        if not same.any():
            break
        a, b = a[same], b[same]
        both = sizes[a] + sizes[b]
        fits = np.flatnonzero((both < least) & (both + room[bins[a]] >= size))
        if len(fits):
            pick = fits[np.argmin(both[fits])]
            best, least = np.array([a[pick], b[pick]]), both[pick]
    return best


def _place(size: int, source: int, sizes: np.ndarray, bins: np.ndarray, room: np.ndarray) -> bool:
    """Take a piece of ``size`` out of bin ``source``: by a move, or for one or two smaller pieces.

    The caller has marked the piece itself as in no bin.  Returns whether a bin took it that is then
    fuller than ``source`` was, so that the sum of squared fills has grown.
    """
    fits = np.flatnonzero((room >= size) & (room - size < room[source]))
    fits = fits[fits != source]
    if len(fits):
        best = fits[np.argmin(room[fits])]
        room[best] -= size
        room[source] += size
        bins[bins == -1] = best
        return True
    inside = np.flatnonzero((bins >= 0) & (bins != source))
    inside = inside[room[bins[inside]] <= room[source]]
    space = room[bins[inside]]
    single = inside[(sizes[inside] < size) & (sizes[inside] + space >= size)]
    if len(single):
        out = single[np.argmin(sizes[single])]
        target, gone = bins[out], np.array([out])
    else:
        gone = _smallest_pair(size, inside[sizes[inside] < size], sizes, bins, room)
        if gone is None:
            return False
        target = bins[gone[0]]
    freed = int(sizes[gone].sum())
    bins[bins == -1] = target
    bins[gone] = source
    room[target] -= size - freed
    room[source] += size - freed
    return True


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each size after best fit and local search; stops at the least possible number of bins."""
    bins = best_fit(sizes, capacity)
    least = math.ceil(sizes.sum() / capacity)
    room = capacity - np.bincount(bins, sizes).astype(np.int64)
    moved = True
    while moved and (room < capacity).sum() > least:
        moved = False
        open_bins = np.flatnonzero((room < capacity) & (room > 0))
        for source in open_bins[np.argsort(-room[open_bins], kind="stable")].tolist():
            for i in sorted(np.flatnonzero(bins == source).tolist(), key=lambda i: -sizes[i]):
                bins[i] = -1
                if _place(int(sizes[i]), source, sizes, bins, room):
                    moved = True
                else:
                    bins[i] = source
            if room[source] == capacity and (room < capacity).sum() <= least:
                break
    return bins


def pack_texts(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize every text, add ``end_id``, and pack the pieces into sequences of at most ``length`` tokens.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (tokens of its text before it),
    ``length``, ``ids_crc32`` (of its unsigned little-endian 32-bit ids), ``sequence_id`` and ``offset``
    in that sequence.  Only longer texts are cut, into full pieces and a rest.  Null texts count as
    empty and have the end id alone; repeated rows are packed like others; other columns are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = staged(token_pieces(rows, tokenizer_file, end_id, length), "token-pieces")
    groups = max(1, math.ceil(pieces.where(F.col("length") < length).count() / GROUP))
    mixed = F.xxhash64("id", "piece", "ids_crc32")
    shape = pieces.schema.fieldNames()

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "piece", "ids_crc32"], ignore_index=True)
        group["bin"] = pack(group["length"].to_numpy(), length)
        group["offset"] = group.groupby("bin")["length"].cumsum() - group["length"]
        group["sequence_id"] = group["group"] + groups * group["bin"]
        return group[[*shape, "sequence_id", "offset"]]

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    part = pieces.where(F.col("length") < length).withColumn("group", F.pmod(mixed, F.lit(groups)))
    packed = part.groupBy("group").applyInPandas(fill, f"{kinds}, sequence_id long, offset long")
    full = pieces.where(F.col("length") == length)
    full = full.withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return packed.unionByName(full).withColumnRenamed("id", id_col)
