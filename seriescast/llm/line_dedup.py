"""Removal of repeated lines from a corpus, lines that differ in up to a fifth of their words included.

Equal lines are found by the hash of their words, and only the earliest goes on.  For these, the runs of three successive words of each
line, taken as a ring, are put in one order that holds for all lines, rare ones first.  An edit changes three runs at
most, so lines ``k`` edits apart share two of their first ``3 k + 2``.  Runs of three words hardly ever meet by chance,
however large the corpus.  Each line is compared first with the earliest line that has such runs.  Where that is too
far and more lines have them, those lines are joined once more on pairs of words, of which an edit changes two: lines
that share no more than a passage then have nothing in common.  Which runs are common is told from the word pairs of
all texts.  Any order gives the same result; a good one keeps passages that many lines share from making candidates of
them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from seriescast.llm.staging import staged
from seriescast.llm.textbatch import SpanHasher, Words, as_long, mix, slices, words

STEP = 0x2545F4914F6CDD1D
#: Two lines repeat if they are at most one edit apart for so many words of the shorter one.
WORDS_PER_EDIT = 5
#: Runs of words that two such lines share among the first of each.
SHARED = 2
#: Least and most bits, as powers of two, that stand for the places of lines, and how far apart the first lines of two texts lie in them.
FEWEST_BITS, MOST_BITS = 20, 28
LINE_STEP = 92821
#: The places of a line and an earlier one.
PAIR = ["id", "line", "head_id", "head_line"]
#: A key with the place and the number of words of its line.
RECORD = np.dtype([("key", "<u8"), ("id", "<i8"), ("line", "<i4"), ("size", "<i4")])
SHARED_SHAPE = "key long, id long, line int, size int, head_id long, head_line int, head_size int, many boolean, sought boolean"
#: Places for the frequencies of word pairs, a power of two, and the parts in which tasks pass them on.
PAIR_PLACES, PAIR_PARTS = 1 << 22, 64
#: Keys that a task packs at once, keys in a bucket, and pairs of lines that a task compares, on average.
BUFFER, KEYS_PER_BUCKET, PAIRS_PER_TASK = 1 << 20, 1 << 19, 1 << 14


def line_spans(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, line number within the text, first word and end word of every line that has a word."""
    feeds = np.flatnonzero(found.buffer == 10)
    begin = feeds[:-1] + 1
    text = np.searchsorted(found.begins, begin, side="right") - 1
    number = np.arange(len(begin)) - np.searchsorted(begin, found.begins)[text]
    first, last = np.searchsorted(found.starts, begin), np.searchsorted(found.starts, feeds[1:])
    worded = last > first
    return text[worded], number[worded], first[worded], last[worded]


def powers(base: int, n: int) -> np.ndarray:
    factors = np.full(max(n, 1), base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Sequences:
    """Hashes of any runs of a batch's words, from one running sum."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.undo = powers(pow(STEP, -1, 1 << 64), len(hashes) + 1)
        self.total = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers(STEP, len(hashes))[: len(hashes)], dtype=np.uint64)])

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (self.total[last] - self.total[first]) * self.undo[first]


def word_pairs(found: Words, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The hash of every pair of successive words within a line."""
    size = last - first
    line = np.repeat(np.arange(len(size)), size)
    inside = np.flatnonzero(line[1:] == line[:-1])
    return mix(found.hashes[inside] * np.uint64(STEP) + found.hashes[inside + 1])


def first_runs(found: Words, first: np.ndarray, last: np.ndarray, least: int, common: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each line's first runs of ``run`` words, two or three, in the common order: ``SHARED`` more than its edits may change.

    Returns the line of each key, and the keys.  A line's first word follows its last, so it has as many runs as words.
    Runs whose word pairs all have a frequency in ``common``, which has one place for each value of the hash's last
    bits, come last; the others start with the longest.  A run that a line has several times counts as several runs.
    Lines of fewer than ``least`` words have no keys.
    """
    size = np.where(last - first >= least, last - first, 0)
    line, start = np.repeat(np.arange(len(size)), size), np.cumsum(size) - size
    at = np.arange(len(line))
    word = at + (first - start)[line]
    after = at + 1
    ends = (start + size - 1)[size > 0]
    after[ends] = start[size > 0]
    hashes, length = found.hashes[word], found.ends[word] - found.starts[word]
    pair = mix(hashes * np.uint64(STEP) + hashes[after])
    often = common[(pair & np.uint64(len(common) - 1)).astype(np.int64)]
    often[ends] = np.iinfo(often.dtype).max
    name, length = pair, length + length[after]
    if run == 3:
        third = after[after]
        often, name = np.minimum(often, often[after]), mix(pair * np.uint64(STEP) + hashes[third])
        length = length + (found.ends[word] - found.starts[word])[third]
    short = (255 - np.minimum(length, 255)).astype(np.uint64) >> np.uint64(2)
    rank = np.frexp(often)[1].astype(np.uint64) << np.uint64(6) | np.where(often > 0, np.uint64(0), short)
    bits = np.uint64(len(size).bit_length())
    order = np.argsort((line.astype(np.uint64) << (np.uint64(64) - bits)) | (((rank << np.uint64(52)) | (name >> np.uint64(12))) >> bits))
    name = name[order]
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (name[1:] != name[:-1]) | (line[1:] != line[:-1])
    again = at - np.maximum.accumulate(np.where(fresh, at, 0))
    used = at - start[line] < (run * (size // WORDS_PER_EDIT) + SHARED)[line]
    return line[used], mix(name[used] + again[used].astype(np.uint64) * np.uint64(STEP))


def word_edits(a: list[int], b: list[int]) -> int:
    """Least number of words to replace, add or leave out to turn ``a`` into ``b``.

    Columns of the usual table are kept as differences, one bit a row (Myers' algorithm).
    """
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << len(a) >> 1
    up, down, edits = full, 0, len(a)
    for word in b:
        same = places.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | (full & ~(across | up)), up & across
        edits += bool(more & last) - bool(less & last)
        more, less = (more << 1 | 1) & full, less << 1 & full
        up, down = less | (full & ~(same | down | more)), more & (same | down)
    return edits


def _scan(texts: DataFrame, emit: Callable[[pa.RecordBatch, Words, tuple, np.ndarray], list], shape: str) -> DataFrame:
    """Rows that ``emit`` makes of the lines of each batch of texts, given their spans and the hash of their words."""
    names = [field.split()[0] for field in shape.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in slices(batches, "text"):
            found = words(batch.column("text"), hasher)
            spans = line_spans(found)
            name = mix(Sequences(found.hashes)(*spans[2:]))
            yield pa.RecordBatch.from_arrays(emit(batch, found, spans, name), names)

    return texts.mapInArrow(run, shape)


def _lines(texts: DataFrame) -> DataFrame:
    """One row per line with a word: its text, number, number of words, and name, the hash of its words."""

    def emit(batch: pa.RecordBatch, found: Words, spans: tuple, name: np.ndarray) -> list:
        text, number, first, last = spans
        return [batch.column("id").take(pa.array(text)), pa.array(number, pa.int32()), pa.array(last - first, pa.int32()), as_long(name)]

    return _scan(texts, emit, "id long, line int, size int, name long")


def _by_column(values: np.ndarray) -> bytes:
    """The first bytes of all values, then their second ones, and so on: compression removes those that hardly change."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _from_columns(value: bytes, kind: np.dtype) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(value, dtype=np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()


def common_pairs(texts: DataFrame, least: int = 8) -> np.ndarray:
    """Frequencies of the word pairs that most lines have, at the last bits of their hash.

    Every pair of every text is counted.  Pairs that share a place are counted together, so only places with
    ``least`` more than twice the average are taken for common; the others are 0.
    """
    kind, names = np.dtype("<u4"), ["part", "counts"]

    def rows(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.int32()), pa.array(map(_by_column, counts.values()), pa.binary())], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = SpanHasher(), np.zeros(PAIR_PLACES, dtype=kind)
        for batch in slices(batches, "text"):
            found = words(batch.column("text"), hasher)
            place, n = np.unique((word_pairs(found, *line_spans(found)[2:]) & np.uint64(PAIR_PLACES - 1)).astype(np.uint32), return_counts=True)
            total[place] += n.astype(kind)
        yield rows({i: part for i, part in enumerate(np.split(total, PAIR_PARTS)) if part.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, value in zip(batch.column("part").to_pylist(), batch.column("counts")):
                counts = _from_columns(value.as_py(), kind).astype(np.int64) + total.get(part, 0)
                total[part] = np.minimum(counts, np.iinfo(kind).max).astype(kind)
        yield rows(total)

    shape = "part int, counts binary"
    common = np.zeros((PAIR_PARTS, PAIR_PLACES // PAIR_PARTS), dtype=kind)
    for part, value in texts.mapInArrow(count, shape).repartition(PAIR_PARTS, "part").mapInArrow(add, shape).collect():
        common[part] = _from_columns(bytes(value), kind)
    common[common < least + 2 * common.mean()] = 0
    return common.ravel()


def _packed_keys(texts: DataFrame, least: int, common: np.ndarray, buckets: int, size: int, wanted: np.ndarray | None = None) -> DataFrame:
    """The keys of every line, or of those ``wanted``, from runs of ``size`` words: each a record of ``RECORD``, in one value for each bucket of keys and ``BUFFER`` keys.

    The records lie by column and compressed, as they are most of what is shuffled.
    Of equal lines among those that a value is made from, only the earliest has keys.
    """

    def pack(lines: list, records: list) -> pa.RecordBatch:
        name, ids, number, keys = map(np.concatenate, zip(*lines))
        order = np.lexsort((number, ids, name))
        earliest = np.zeros(len(name), dtype=bool)
        earliest[order] = np.concatenate([[True], name[order][1:] != name[order][:-1]])
        record = np.concatenate(records)[np.repeat(earliest, keys)]
        bucket = ((record["key"] & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.int32)
        record["key"] >>= np.uint64(32)
        record = record[np.argsort(bucket.astype(np.uint16) if buckets < 1 << 16 else bucket, kind="stable")]
        ends = np.cumsum(np.bincount(bucket, minlength=buckets))
        cuts = [(i, start, end) for i, (start, end) in enumerate(pairwise([0, *ends.tolist()])) if end > start]
        rows = [pa.compress(_by_column(record[start:end]), codec="zstd", asbytes=True) for _, start, end in cuts]
        place = [pa.array(x, pa.int32()) for x in ([i for i, _, _ in cuts], [end - start for _, start, end in cuts])]
        return pa.RecordBatch.from_arrays([*place, pa.array(rows, pa.binary())], ["bucket", "n", "records"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, lines, records, held = SpanHasher(), [], [], 0
        for batch in slices(batches, "text"):
            found = words(batch.column("text"), hasher)
            text, number, first, last = line_spans(found)
            if wanted is not None:
                some = _has_line(wanted, batch.column("id").to_numpy()[text], number)
                text, number, first, last = text[some], number[some], first[some], last[some]
            line, keys = first_runs(found, first, last, least, common, size)
            record = np.empty(len(keys), dtype=RECORD)
            record["key"], record["id"], record["line"] = keys, batch.column("id").to_numpy()[text[line]], number[line]
            record["size"] = (last - first)[line]
            lines.append((mix(Sequences(found.hashes)(first, last)), batch.column("id").to_numpy()[text], number, np.bincount(line, minlength=len(text))))
            records.append(record)
            held += len(keys)
            if held > BUFFER:
                yield pack(lines, records)
                lines, records, held = [], [], 0
        if held:
            yield pack(lines, records)

    return texts.mapInArrow(run, "bucket int, n int, records binary")


def shared_records(values: Iterator[tuple[int, bytes]], limit: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Records whose key another line has too: their group, the records, and the earliest record of each one's group.

    Lines of one key whose lengths lie too far apart are put in different groups, and those that are left alone
    go.  Beyond ``limit`` records only the earliest of each key is held on to, and the others are
    passed on at once; so a key that very many lines have takes no more memory than any other.
    """
    held, shared, fresh, count, early = np.empty(0, dtype=RECORD), np.empty(0, dtype=bool), [], 0, False

    def settle() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All records in order, their group's name, the place of its first record and whether it is shared."""
        record = np.concatenate([held, *fresh])
        known = np.concatenate([shared, np.zeros(len(record) - len(held), dtype=bool)])
        if not early:
            order = np.argsort(record["key"])
            apart = np.concatenate([[True], np.diff(record["key"][order]) != 0, [True]])
            order = order[~(apart[1:] & apart[:-1])]
            record, known = record[order], known[order]
        group = record["key"].copy()
        if not early and len(record):
            order = np.lexsort((record["size"], group))
            record, known, size = record[order], known[order], record["size"][order].astype(np.int64)
            apart = np.concatenate([[True], (record["key"][1:] != record["key"][:-1]) | (np.diff(size) > size[:-1] // WORDS_PER_EDIT)])
            alone = apart & np.concatenate([apart[1:], [True]])
            chain = np.maximum.accumulate(np.where(apart, np.arange(len(record)), 0))
            group = mix(record["key"] * np.uint64(STEP) + size[chain].astype(np.uint64))
            record, known, group = record[~alone], known[~alone], group[~alone]
        order = np.lexsort((record["line"], record["id"], group))
        record, known, group = record[order], known[order], group[order]
        new = np.concatenate([[True], group[1:] != group[:-1]])[: len(group)]
        first = np.maximum.accumulate(np.where(new, np.arange(len(group)), 0))
        known = np.bincount(first, known | ~new, minlength=len(group))[first] > 0
        return record, group, first, known

    for bucket, value in values:
        record = _from_columns(value, RECORD)
        record["key"] |= np.uint64(bucket << 40)
        fresh.append(record)
        count += len(record)
        if count > max(limit, len(held)):
            early = True
            record, group, first, known = settle()
            head = first == np.arange(len(first))
            yield group[~head], record[~head], record[first[~head]]
            held, shared, fresh, count = record[head], known[head], [], 0
    if len(held) or fresh:
        record, group, first, known = settle()
        yield group[known], record[known], record[first[known]]


def _shared_keys(packed: DataFrame, buckets: int, limit: int, lines: np.ndarray) -> DataFrame:
    """One row for each key of a line that an earlier line has too, beside the earliest such line.

    ``many`` tells keys that may have more than two lines; only for these, the earliest line has a row as well.
    ``sought`` tells lines in the bitmap ``lines`` that have an earlier one; keys without any have no rows.
    """
    names = [field.split()[0] for field in SHARED_SHAPE.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for one in range(len(batch)) for row in batch.slice(one, 1).to_pylist())
        values = ((row["bucket"], pa.decompress(row["records"], row["n"] * RECORD.itemsize, codec="zstd", asbytes=True)) for row in rows)
        whole = True
        for group, record, head in shared_records(values, limit):
            leads = (record["id"] == head["id"]) & (record["line"] == head["line"])
            whole = whole and bool(leads.any())
            start = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])[: len(group)])
            count = np.diff([*start, len(group)])
            many = np.repeat(count > 2, count) if whole else np.ones(len(group), dtype=bool)
            sought = _has_line(lines, record["id"], record["line"]) & ~leads
            needed = np.repeat(np.logical_or.reduceat(sought, start), count) if whole and len(group) else np.ones(len(group), dtype=bool)
            wanted = np.flatnonzero(needed & (many | sought))
            whole = False
            for at in range(0, len(wanted), 1 << 17):
                part = wanted[at : at + (1 << 17)]
                columns = [np.ascontiguousarray(r[part][field]) for r in (record, head) for field in ("id", "line", "size")]
                yield pa.RecordBatch.from_arrays([as_long(group[part]), *map(pa.array, columns), pa.array(many[part]), pa.array(sought[part])], names)

    return packed.repartition(buckets, "bucket").mapInArrow(run, SHARED_SHAPE)


def _bitmap(cells: DataFrame, bits: int) -> np.ndarray:
    """``bits`` bits, of which those are set that the only column names."""
    bit = F.col(cells.columns[0])
    marks = cells.groupBy(F.shiftright(bit, 5).cast("int").alias("cell")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1), bit.bitwiseAND(31).cast("int"))).alias("bits")).toPandas()
    bitmap = np.zeros(bits >> 5, dtype=np.uint32)
    bitmap[marks["cell"].to_numpy(dtype=np.int64)] = marks["bits"].to_numpy(dtype=np.int32).view(np.uint32)
    return bitmap


def _is_set(bitmap: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """Whether the bits are set to which these numbers lead, by as many of their last digits as the bitmap has room for."""
    bit = bit & ((len(bitmap) << 5) - 1)
    return (bitmap[bit >> 5] >> (bit & 31).astype(np.uint32) & np.uint32(1)).astype(bool)


def _line_bitmap(places: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of lines: all of ``places`` are in it, and a few others."""
    return _bitmap(places.select((F.col("id").bitwiseAND(bits - 1) * LINE_STEP + F.col("line")).bitwiseAND(bits - 1)), bits)


def _has_line(bitmap: np.ndarray, ids: np.ndarray, line: np.ndarray) -> np.ndarray:
    return _is_set(bitmap, (ids & ((len(bitmap) << 5) - 1)) * LINE_STEP + line)


def _line_words(texts: DataFrame, places: DataFrame, bits: int) -> DataFrame:
    """The words of the lines at these places, 32 bits of hash each.

    The texts are scanned with two bitmaps in hand instead of being shuffled to the places.  Lines
    that only share a bit with a place come along and find no partner in the join that follows.
    """
    in_text, in_line = _bitmap(places.select(F.col("id").bitwiseAND(bits - 1)), bits), _line_bitmap(places, bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        wanted = (b.filter(pa.array(_is_set(in_text, b.column("id").to_numpy()))) for b in batches)
        for batch in slices((b for b in wanted if len(b)), "text"):
            found = words(batch.column("text"), hasher)
            text, number, first, last = line_spans(found)
            ids, hashes = batch.column("id").to_numpy()[text], (found.hashes >> np.uint64(32)).astype(np.uint32)
            at = np.flatnonzero(_has_line(in_line, ids, number))
            rows = [hashes[i:j].tobytes() for i, j in zip(first[at], last[at])]
            yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(number[at], pa.int32()), pa.array(rows, pa.binary())], ["id", "line", "words"])

    return texts.mapInArrow(run, "id long, line int, words binary")


def near(a: bytes, b: bytes) -> bool:
    """Whether two lines of 32-bit words are few enough edits apart."""
    if a == b:
        return True
    x, y = (np.frombuffer(line, dtype=np.uint32).tolist() for line in (a, b))
    most = min(len(x), len(y)) // WORDS_PER_EDIT
    for one, other in ((x, y), (y, x)):
        if len(one) - sum(map(set(other).__contains__, one)) > most:
            return False
    return word_edits(x, y) <= most


def _close(pairs: DataFrame, texts: DataFrame, bits: int, name: str) -> DataFrame:
    """The places of the lines in ``pairs`` that are few enough edits from the other line."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("words").to_pylist(), batch.column("other_words").to_pylist())
            yield batch.select(["id", "line"]).filter(pa.array([near(a, b) for a, b in both], pa.bool_()))

    pairs = staged(pairs, f"{name}-pairs")
    tasks = 1 + pairs.count() // PAIRS_PER_TASK
    place, other = ["id", "line"], ["head_id", "head_line"]
    hashes = staged(_line_words(texts, pairs.select(*place).union(pairs.select(*other)), bits), f"{name}-words")
    joined = pairs.join(hashes.toDF(*other, "other_words"), other).repartition(tasks, *place).join(hashes.repartition(tasks, *place), place)
    return staged(joined.select(*place, "words", "other_words").mapInArrow(compare, "id long, line int").distinct(), f"{name}-lines")


def _near_earlier(texts: DataFrame, lines: DataFrame, keys: int, least: int, limit: int = 1 << 22) -> DataFrame:
    """Places of lines with an earlier line few edits away; the distinct ``lines`` together have about so many ``keys``."""
    buckets, common, place = 1 + keys // KEYS_PER_BUCKET, common_pairs(texts), ["id", "line"]
    bits = 1 << min(max((keys // 2).bit_length(), FEWEST_BITS), MOST_BITS)

    def alike(both: DataFrame) -> DataFrame:
        """Of rows with a shared key, the pairs of a line and an earlier one that have enough keys in common and a like length."""
        short, long = F.least("size", "head_size"), F.greatest("size", "head_size")
        both = both.where((F.struct("id", "line") > F.struct("head_id", "head_line")) & (long - short <= F.floor(short / WORDS_PER_EDIT)))
        return both.groupBy(*PAIR).count().where(F.col("count") >= SHARED).select(*PAIR)

    distinct = _line_bitmap(lines, bits)
    shared = staged(_shared_keys(_packed_keys(texts, least, common, buckets, 3, distinct), buckets, limit, distinct), "shared-runs")
    found = _close(alike(shared.where("sought")), texts, bits, "first-near")
    # Only a line with several shared keys, one of them of more than two lines, may be near to another than the earliest.
    several = shared.where("sought").groupBy(*place).agg(F.count("*").alias("n"), F.max("many").alias("many"))
    left = staged(several.where(F.col("many") & (F.col("n") >= SHARED)).join(found, place, "left_anti").select(*place), "lines-left")
    groups = shared.where("many").join(left, place, "left_semi").select("key").distinct()
    around = _line_bitmap(shared.where("many").join(groups, "key", "left_semi"), bits)
    packed = _packed_keys(texts, least, common, buckets, 2, around)
    shared = staged(_shared_keys(packed, buckets, limit, _line_bitmap(left, bits)), "shared-pairs-of-words")
    others = [F.col(c).alias(f"head_{c}") for c in ("id", "line", "size")]
    earlier = shared.where("many").select("key", *others).union(shared.where("not many").select("key", "head_id", "head_line", "head_size"))
    both = shared.where("sought").select("key", "id", "line", "size").join(earlier, "key")
    return found.union(_close(alike(both), texts, bits, "other-near"))


@F.pandas_udf(StringType())
def _keep_lines(text: pd.Series, lines: pd.Series) -> pd.Series:
    """The text without the worded lines that are not listed."""
    out = []
    for t, keep in zip(text, lines):
        kept = set() if keep is None else set(keep)
        out.append(None if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if i in kept or not x.strip(" \t\v\f\r")))
    return pd.Series(out, dtype=object)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 10) -> DataFrame:
    """Keep each line of the corpus once, in the text with the smallest id (and there at its first place).

    Lines repeat if their words are equal or, from ``least`` words on, if at most one word for every five
    of the shorter line is replaced, added or missing; a line goes if an earlier line is that close to it.  Lines without words stay.  Returns all
    columns and rows of ``docs`` with the shorter text, and ``dropped_lines``.  The id is a unique
    integer; rows that share one are taken as one text, and a row without id or text stays as it is.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    first = _lines(texts).groupBy("name").agg(F.min(F.struct("id", "line")).alias("place"), F.min("size").alias("size"))
    first = staged(first.select("place.*", "size"), "distinct-lines")
    long = first.where(F.col("size") >= least)
    keys = long.agg(F.sum(3 * F.floor(F.col("size") / WORDS_PER_EDIT) + SHARED)).first()[0] or 0
    kept = first.join(_near_earlier(texts, long, keys, least), ["id", "line"], "left_anti")
    kept = kept.groupBy("id").agg(F.collect_list("line").alias("lines"))
    others = [c for c in docs.columns if c not in (text_col, "dropped_lines")]
    rows = docs.select(F.struct(*others).alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("old"))
    shorter = F.when(F.col("id").isNull(), F.col("old")).otherwise(_keep_lines(F.col("old"), F.col("lines")))
    joined = rows.join(kept, "id", "left").withColumn("new", shorter)
    count = [F.coalesce(F.size(F.split(c, "\n")), F.lit(0)) for c in ("old", "new")]
    gone = F.when(F.col("new") == F.col("old"), 0).when(F.col("new") == "", count[0]).otherwise(count[0] - count[1])
    columns = [F.col("new").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != "dropped_lines"]
    return joined.select(*columns, F.coalesce(gone, F.lit(0)).cast("int").alias("dropped_lines"))
