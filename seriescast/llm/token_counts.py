"""Token counts of whole texts without tokenizing each text.

A piece model of the byte-pair kind never joins pieces across a word boundary, so the token
count of a text is the sum over its words.  The lengths of the corpus' frequent words are
worked out once and broadcast (a table of bounded size); a task encodes each remaining word
once and keeps its length in a cache of its own.  No word is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.llm.pieces import SPACE, segments, splits_at_words
from seriescast.llm.textbatch import slices


def frequent_words(docs: DataFrame, text_col: str, size: int) -> list[str]:
    """About the ``size`` most frequent words of the corpus, from mergeable sketches over every text."""
    word = docs.select(F.explode(F.split(F.col(text_col), "[ \n]")).alias("word"))
    top = word.agg(F.expr(f"approx_top_k(word, {size}, {4 * size})").alias("top")).first()
    return [row["item"] for row in top["top"] or [] if row["item"]]


def lengths(model: sentencepiece.SentencePieceProcessor, parts: Iterable[str]) -> dict[str, int]:
    """Token counts of text segments; a line feed before each keeps the model from adding a space."""
    parts = list(parts)
    before = len(model.encode("\n"))
    return {p: len(ids) - before for p, ids in zip(parts, model.encode(["\n" + p for p in parts], num_threads=1))}


class WordLengths:
    """Token counts by word: the broadcast table, and a bounded cache of what the model said of other words."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, known: dict[str, int], cache_size: int) -> None:
        self.model, self.known, self.cache_size = model, known, cache_size
        self.table = dict(known)

    def count(self, texts: list[str]) -> list[int]:
        """Token counts of ``texts``.  A full cache starts anew with the words of these texts."""
        cut = [segments(t) for t in texts]
        words = set().union(*cut)
        new = words.difference(self.table)
        if len(self.table) + len(new) > len(self.known) + self.cache_size:
            self.table = dict(self.known)
            new = words.difference(self.table)
        self.table.update(lengths(self.model, new))
        return [sum(map(self.table.__getitem__, parts)) for parts in cut]


def token_counts(
    docs: DataFrame,
    model_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = 4096,
    table_size: int = 32768,
    cache_size: int = 500_000,
) -> DataFrame:
    """Bytes and tokens of every text under the piece model at ``model_file``.

    Returns the id, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens), one
    row per input row.  Null and empty texts have zero bytes and tokens; repeated rows stay; other
    columns are left out.  ``table_size`` bounds the broadcast table and ``cache_size`` the words
    that a task remembers; neither changes a count.  The file must exist on every executor.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    if not splits_at_words(model):
        raise ValueError(f"pieces of {model_file} span several words, so counts by word would be wrong")
    table = lengths(model, (SPACE + w for w in frequent_words(docs, text_col, table_size) if SPACE not in w))
    known = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = WordLengths(sentencepiece.SentencePieceProcessor(model_file=model_file), known.value, cache_size)
        for batch in slices(batches, "text"):
            counts = own.count([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
