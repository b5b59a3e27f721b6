"""Text operators against brute force and the tokenizer libraries, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seriescast.llm import line_dedup
from seriescast.llm.license_scan import TEMPLATES, scan_licenses
from seriescast.llm.line_dedup import drop_repeated_lines
from seriescast.llm.ngram_join import components, similar_texts
from seriescast.llm.packing import pack, pack_texts
from seriescast.llm.piece_codec import PieceCodec, encode_and_decode
from seriescast.llm.quality_model import score_quality
from seriescast.llm.quality_rules import quality_rules
from seriescast.llm.sharding import claim_slots, shard_rows
from seriescast.llm.token_counts import token_counts
from seriescast.llm.topk_search import top_products

SHAPE = "doc_id long, text string, lang string, source string, id string, words int"
PARTS = ["a", "the", "of", " ", "  ", "\n", "\t", "<s>", "é", "漢", "▁", ".", ",", "🙂", "\x00", "ing", "\r", "12", "́", "<|endoftext|>", "X", "=="]


def tokenizer(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: odd characters, null, empty, very long, repeated and nearly repeated ones."""
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = ["".join(pick.choices(PARTS, k=pick.randint(0, 30))) for _ in range(60)] + [None, "", " ", "\n\n", "one", "one two"]
    lines = [" ".join(pick.choices(vocabulary, k=pick.randint(9, 30))) for _ in range(60)]
    for _ in range(80):
        chosen = [line.split(" ") for line in pick.sample(lines, pick.randint(1, 5))]
        if pick.random() < 0.6:
            words = pick.choice(chosen)
            at = pick.randrange(len(words))
            words[at : at + pick.randint(0, 1)] = ["new"] * pick.randint(0, 1)
            for _ in range(pick.randint(0, len(words) // 4)):
                words[pick.randrange(len(words))] = "other"
        rows.append("\n".join(" ".join(w) for w in chosen))
    rows += rows[-10:] + ["\n".join(lines) * 20]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "web", "x", 1) for i, t in texts.items()], SHAPE)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SHAPE)


def test_token_counts_equal_the_library(docs, empty, texts):
    file = tokenizer("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    got = {r.doc_id: tuple(r)[1:] for r in token_counts(docs, file, limit=20, cache_size=50).collect()}
    counts = {i: len(model.encode(t or "")) for i, t in texts.items()}
    assert got == {i: (len((t or "").encode()), counts[i], counts[i] > 20) for i, t in texts.items()}
    assert token_counts(empty, file).count() == 0


def test_codec_equals_the_library(docs, empty, texts):
    file = tokenizer("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    for row in encode_and_decode(docs, file).collect():
        ids = [1, *model.encode(texts[row.doc_id] or ""), 2]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == model.decode(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert encode_and_decode(empty, file).count() == 0


def test_any_ids_decode_as_in_the_library():
    file, pick = tokenizer("piece_bpe_32k.model"), random.Random(1)
    model, codec = sentencepiece.SentencePieceProcessor(model_file=file), PieceCodec(file)
    for _ in range(2000):
        ids = [pick.choice([0, 1, 2, pick.randrange(3, 259), pick.randrange(32000)]) for _ in range(pick.randint(0, 8))]
        assert codec.decode(np.array(ids, np.uint32).tobytes()) == model.decode(ids)


def expected_lines(texts: dict[int, str], least: int) -> dict[int, str]:
    """Every line against all earlier ones: equal words, or one edit at most for every five words."""

    def close(a: list[bytes], b: list[bytes]) -> bool:
        most = min(len(a), len(b)) // 5
        if min(len(a), len(b)) < least or abs(len(a) - len(b)) > most:
            return False
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            above, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        return row[-1] <= most

    seen, out = [], {}
    for i, text in texts.items():
        kept = []
        for line in text.split("\n"):
            words = line.encode().split()
            if not words or not any(words == w or close(words, w) for w in seen):
                kept.append(line)
            if words:
                seen.append(words)
        out[i] = "\n".join(kept)
    return out


def test_line_dedup_against_all_earlier_lines(docs, empty, texts):
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    whole = {i: t for i, t in texts.items() if t is not None}
    assert got == dict.fromkeys(texts) | expected_lines(whole, 10)
    assert drop_repeated_lines(docs).columns == [*docs.columns, "dropped_lines"]
    assert drop_repeated_lines(empty).count() == 0
    clash = docs.selectExpr("doc_id as _id", "text as lines", "lang as id", "source as old", "words as row")
    again = drop_repeated_lines(clash, "_id", "lines")
    assert again.columns == [*clash.columns, "dropped_lines"] and {r._id: r.lines for r in again.collect()} == got


@pytest.mark.parametrize("limit", [5, 10**6])
def test_shared_keys_with_little_and_much_memory(limit):
    """Every pair of lines with a common key and a like length keeps that key, however few records fit in memory."""
    pick = random.Random(5)
    rows = sorted({(pick.choice([1, 1, 1, *range(2, 40)]), i, i % 3, pick.randrange(10, 40)) for i in range(300)}, key=lambda r: pick.random())
    values = []
    for start in range(0, 300, 30):
        records = np.array(rows[start : start + 30], dtype=line_dedup.RECORD)
        values.append((0, np.ascontiguousarray(records.view(np.uint8).reshape(len(records), -1).T).tobytes()))
    found, heads = {}, []
    for group, record, head in line_dedup.shared_records(iter(values), limit):
        for g, r, h in zip(group.tolist(), record.tolist(), head.tolist()):
            assert r[1] not in found and h[1] <= r[1]
            found[r[1]] = g
            heads.append(h[1])
    assert set(heads) <= set(found)
    for key, i, _, size in rows:
        for other, j, _, longer in rows:
            if i != j and key == other and 0 <= longer - size <= size // 5:
                assert found[i] == found[j]


def test_lines_that_share_a_passage_are_not_all_compared(spark, monkeypatch):
    """Lines made up for this test: half of each is a passage that all of them have."""
    pick = random.Random(4)
    passage = " ".join(f"common{i}" for i in range(20))
    rows = [(i, passage + " " + " ".join(f"x{pick.randrange(10**9)}" for _ in range(20))) for i in range(800)]
    compared = []
    real = line_dedup.staged

    def counting(frame, name):
        out = real(frame, name)
        if name.endswith("-pairs") :
            compared.append(out.count())
        return out

    monkeypatch.setattr(line_dedup, "staged", counting)
    assert drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("dropped_lines > 0").count() == 0
    assert sum(compared) < 1600


def test_common_word_pairs_are_counted_in_every_text(spark):
    """Texts made up for this test: each has its own words and one pair that all of them have twice."""
    rows = [(i, f"same pair\nsame pair\nown{i} word{i}") for i in range(30_000)]
    common = line_dedup.common_pairs(spark.createDataFrame(rows, "id long, text string"))
    assert sorted(common[common > 0].tolist()) == [60_000]


def test_rare_word_pairs_are_counted_across_partitions(spark):
    """Texts made up for this test: a pair counts in full, also where a partition has it only once."""
    rows = [(i, f"same pair\nown{i} word{i}") for i in range(12)]
    common = line_dedup.common_pairs(spark.createDataFrame(rows, "id long, text string").repartition(12, "id"))
    assert sorted(common[common > 0].tolist()) == [12]


def test_lines_that_share_word_pairs_by_chance_share_no_keys(spark, monkeypatch):
    """Lines made up for this test: each has ten word pairs that one other line has too, in another order."""
    pick = random.Random(6)
    pairs = [f"first{i % 4000:04d} other{i % 4000:04d}" for i in range(8000)]
    pick.shuffle(pairs)
    rows = [(i, " ".join(pairs[10 * i : 10 * i + 10])) for i in range(800)]
    shared = []
    real = line_dedup.staged

    def counting(frame, name):
        out = real(frame, name)
        if name.startswith("shared"):
            shared.append(out.count())
        return out

    monkeypatch.setattr(line_dedup, "staged", counting)
    assert drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("dropped_lines > 0").count() == 0
    assert sum(shared) < 100


def test_copies_of_a_line_share_no_keys(spark, monkeypatch):
    """Lines made up for this test: each is in forty texts, apart from each other, and has one near copy at the end."""
    pick = random.Random(8)
    lines = [[f"w{pick.randrange(10**9)}" for _ in range(30)] for _ in range(20)]
    rows = [(i, "\n".join(map(" ".join, lines))) for i in range(40)]
    rows.append((40, "\n".join(" ".join([*line[:-1], "changed"]) for line in lines)))
    shared = []
    real = line_dedup.staged

    def counting(frame, name):
        out = real(frame, name)
        if name == "shared-runs":
            shared.append(out.count())
        return out

    monkeypatch.setattr(line_dedup, "staged", counting)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8, "doc_id")
    assert {r.doc_id: r.dropped_lines for r in drop_repeated_lines(docs).collect()} == {0: 0} | dict.fromkeys(range(1, 41), 20)
    assert 0 < sum(shared) <= 20 * 20


def test_packing_places_every_token_once(docs, empty, texts):
    file = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    rows = pack_texts(docs, file, length=64).collect()
    expected = set()
    for i, text in texts.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = ids[start : start + 64]
            expected.add((i, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert {tuple(r)[:5] for r in rows} == expected and len(rows) == len(expected)
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        places.sort()
        ends = np.cumsum([n for _, n in places])
        assert [o for o, _ in places] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(bins) <= math.ceil(sum(r.length for r in rows) / 64) + 2
    assert pack_texts(empty, file).count() == 0


def test_packing_search_saves_sequences():
    sizes = np.random.default_rng(1).integers(500, 900, 600)
    bins = pack(sizes, 2048)
    assert np.bincount(bins, sizes).max() <= 2048
    assert len(set(bins.tolist())) < len(sizes) / 2.6  # best fit alone leaves two or three pieces in each


def test_licences_by_phrase_and_by_template(spark, empty):
    rows = {
        1: "Released under the MIT License. Under the MIT-license",
        2: "work is\nlicensed, as stated, under the GNU General Public License version 3 today",
        3: "gnu license under no version",
        4: None,
        5: "...",
        6: "Apache License, Version 2.0 and CC BY-NC",
    }
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in scan_licenses(docs).collect()}
    assert got[1] == (9, [1, 5], ["mit"], ["mit"], 1.0)
    assert got[2] == (14, [], [], ["gpl-3"], 1.0)
    assert got[3] == (5, [], [], [], 0.0)
    assert got[4] == got[5] == (0, [], [], [], 0.0)
    assert got[6] == (9, [0, 6], ["apache-2", "cc-by-nc"], ["apache-2", "cc-by-nc"], 1.0)
    assert scan_licenses(empty).count() == 0


def test_licence_statements_that_wrap(spark):
    rows = {
        1: "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated files",
        2: "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
        3: "words before " * 40 + "licensed\nunder the GNU\n\nGeneral Public License\nversion 3" + " words after" * 40,
        4: "licensed under the gnu general" + " words between" * 40 + " public license version 3",
    }
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == {1: ["mit"], 2: ["bsd"], 3: ["gpl-3"], 4: []}


def test_the_more_specific_licence_wins(spark):
    rows = {
        1: "Licensed under the GNU Lesser General Public License, version 3.",
        2: "Licensed under the GNU Affero General Public License version 3",
        3: "licensed under a Creative Commons Attribution-ShareAlike license",
        4: "Licensed under the GNU General Public License version 3, or licensed under the GNU Lesser General Public License version 3",
        5: "licensed under a creative commons attribution-noncommercial-sharealike 4.0 license",
        6: "licensed under a creative commons attribution license",
        7: "licensed under the GNU Lesser General Public License version 2.1",
    }
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    expected = {1: ["lgpl-3"], 2: ["agpl-3"], 3: ["cc-by-sa"], 4: ["gpl-3", "lgpl-3"], 5: ["cc-by-nc-sa"], 6: ["cc-by"], 7: ["lgpl-2"]}
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == expected


def test_templates_against_every_block(spark):
    """Statements with words lost, changed and put in between, made up for this test, against a search of all blocks."""
    pick = random.Random(3)
    rows = []
    for i in range(150):
        words = [f"w{pick.randrange(40)}" for _ in range(pick.randint(0, 12))]
        for template in pick.sample(list(TEMPLATES), pick.randint(1, 3)):
            part = template.split(" ")
            for _ in range(pick.randint(0, 3)):
                at = pick.randrange(len(part))
                part[at : at + pick.randint(0, 1)] = [pick.choice(["new", "the", "lesser", "sharealike", part[at]])] * pick.randint(0, 2)
                part = part or ["x"]
            words += part + [f"w{pick.randrange(40)}" for _ in range(pick.randint(0, 6))]
        rows.append((i, " ".join(words)))
    sets = {template: set(template.split(" ")) for template in TEMPLATES}
    got = {r.doc_id: (set(r.labels) - set(r.base_labels), r.score) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect() if not r.base_labels}
    assert len(got) > 100
    for i, text in rows:
        words, labels, best = text.split(" "), set(), 0.0
        for template, label in TEMPLATES.items():
            own, others = sets[template], set().union(*(s - sets[template] for s in sets.values() if s > sets[template]))
            must = {w for w in own if w.isdigit()}.union(*(own - s for s in sets.values() if s < own))
            for start in [k for k, w in enumerate(words) if w in own]:
                block = list(dict.fromkeys(words[start : start + 2 * len(template.split(" "))]))
                shared = [k for k, w in enumerate(block) if w in own]
                if len(shared) >= 0.9 * len(own) - 1e-9 and must <= set(block) and not others & set(block[: shared[-1]]):
                    labels.add(label)
                    best = max(best, len(shared) / len(own))
        assert i not in got or got[i] == (labels, pytest.approx(best)), text


def test_quality_rules_count_exactly_and_reject_far_texts(spark, docs, empty, texts):
    space = re.compile("[^\x20\x09-\x0d]+")
    for r in quality_rules(docs).collect():
        text = texts[r.doc_id] or ""
        words = space.findall(text)
        runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        again = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if space.search(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert tuple(r)[1:6] == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
    pick = random.Random(2)
    good = [" ".join(f"word{pick.randrange(5000)}" for _ in range(80)) for _ in range(200)]
    rows = [(i, t if i % 10 else t.replace(" ", "$$$ ").upper(), "en", "web") for i, t in enumerate(good)]
    judged = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.where("not kept").collect()} == set(range(0, 200, 10))
    assert quality_rules(empty).count() == 0


@pytest.mark.parametrize("count", [40, 150])
def test_quality_rules_judge_small_languages(spark, count):
    pick = random.Random(7)
    good = [" ".join(f"word{pick.randrange(5000)}" for _ in range(80)) for _ in range(count)]
    rows = [(i, t if i % 10 else t.replace(" ", "$$$ ").upper(), f"l{i % 3}", "web") for i, t in enumerate(good)]
    judged = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert all(r.distance is not None for r in judged)
    assert {r.doc_id for r in judged if not r.kept} == set(range(0, count, 10))


def test_junk_up_to_nearly_half_of_a_source_is_rejected(spark):
    """Texts made up for this test: each source has another share of junk, small ones included."""
    pick = random.Random(11)
    rows, junk = [], set()
    for source, (count, percent) in {"a": (600, 10), "b": (600, 30), "c": (600, 45), "d": (20, 45), "e": (3, 0)}.items():
        for i in range(count):
            text = " ".join(f"word{pick.randrange(5000)}" for _ in range(pick.randint(60, 90)))
            if 100 * i < percent * count:
                junk.add(len(rows))
                text = text.replace(" ", "$$$ ").upper()
            rows.append((len(rows), text, "en", source))
    judged = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in judged if not r.kept} == junk


def test_shards_share_slots_evenly_and_stay_put():
    shards = [f"s{i}" for i in range(10)]
    before, after = claim_slots(shards, 10007), claim_slots(shards[:-1], 10007)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * 10007
    with pytest.raises(ValueError):
        claim_slots(shards, 100)


def test_every_row_has_one_shard(docs, empty):
    placed = shard_rows(docs.withColumn("shard", F.lit("old")), ["a", "b", "c"])
    assert placed.count() == docs.count() and {r.shard for r in placed.collect()} == {"a", "b", "c"}
    assert shard_rows(docs, ["a", "b", "c"], "lang", "doc_id", 50).groupBy("lang", "shard").count().count() == 6
    assert shard_rows(empty, ["a"]).count() == 0


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_texts_against_all_pairs(docs, empty, texts, size, percent):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        runs = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
        sets[i] = runs or ({tuple(words)} if words else set())
    linked = {
        i: {j for j in sets if j != i and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])} for i in sets
    }

    def reach(i: int) -> int:
        seen, todo = {i}, [i]
        while todo:
            new = linked[todo.pop()] - seen
            seen |= new
            todo += new
        return min(seen)

    got = {r.doc_id: tuple(r)[1:] for r in similar_texts(docs, size=size, percent=percent).collect()}
    assert got == {i: (len(sets[i]), reach(i), len(linked[i])) for i in sets}
    assert similar_texts(empty).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101)], "u long, v long")
    assert {r.root for r in components(edges).collect()} == {1, 100}


def test_top_products_against_all_products(spark):
    pick = np.random.default_rng(3)
    vectors = pick.normal(size=(900, 8)) * pick.lognormal(size=(900, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(np.repeat(vectors, 2, axis=0))]
    rows += [(5000, None), (5001, [None] * 8), (5002, [math.nan] * 8), (5003, [math.inf] * 8), (5004, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(64 * np.repeat(vectors, 2, axis=0)).astype(np.int64)
    got = sorted(map(tuple, top_products(table, table.where("vec_id % 20 = 0"), k=7, block=300).collect()))
    expected = []
    for q in range(0, len(whole), 20):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:7]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == sorted(expected)
    assert top_products(table.limit(0), table.limit(0)).count() == 0


def test_quality_scores_of_texts_held_out(spark, docs, empty):
    pick = random.Random(4)

    def text(good: bool) -> str:
        words = [f"{pick.choice('abcdefgh')}{pick.randrange(900)}" for _ in range(pick.randint(20, 90))]
        return " ".join(w if good else w.upper() + "##" for w in words)

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = score_quality(table.drop("quality"), table.where("doc_id < 200").select("doc_id", "quality"))
    right = scored.join(table, "doc_id").where("doc_id >= 200 and predicted = quality").count()
    assert right >= 195
    none = table.limit(0).select("doc_id", "quality")
    assert {r.score for r in score_quality(docs, none).collect()} == {0.5}
    assert score_quality(empty, none).count() == 0
