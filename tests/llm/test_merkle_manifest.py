"""Manifests against trees built by recursion, on rows made up for these tests."""

from __future__ import annotations

import hashlib

import pytest

from seriescast.llm.merkle_manifest import build_manifest, verify_rows

SHAPE = "doc_id long, lang string, text string, tree string, position int, digest string"
SIZES = {None: 3, "": 1, "de": 8, "en": 70, "fr": 9, "é": 1}


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def top_and_paths(nodes: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
    top, above = top_and_paths([digest(*run) for run in runs], arity)
    return top, [[("".join(run[:j]), "".join(run[j + 1 :])), *above[i]] for i, run in enumerate(runs) for j in range(len(run))]


@pytest.fixture(scope="module")
def rows():
    langs = [lang for lang, n in SIZES.items() for _ in range(n)]
    texts = ["Some TEXT", None, "", "ÄÖ 漢字", "long " * 5000]
    return [(7 * i % 997, lang, texts[i % 5], "x", 1, "y") for i, lang in enumerate(langs)]


@pytest.mark.parametrize("arity", [2, 8])
def test_proofs_and_tampered_rows(spark, rows, arity):
    changed = {r[0] for r in rows if r[2] == "Some TEXT"}
    missing = rows[5][0]
    copy = [(r[0], r[1], "some text" if r[0] in changed else r[2], *r[3:]) for r in rows if r[0] != missing]
    table, other = (spark.createDataFrame(x, SHAPE) for x in (rows, [*copy, (5555, "en", "only here", "", 0, "")]))
    manifest = build_manifest(table, ["doc_id", "lang", "text"], "lang", "doc_id", arity)
    got = {r.doc_id: tuple(r)[1:] for r in verify_rows(manifest, other).collect()}

    groups = {lang: sorted(r for r in rows if r[1] == lang) if lang else [r for r in rows if r[1] == lang] for lang in SIZES}
    trees = {lang: top_and_paths([leaf(r) for r in sorted(group, key=lambda r: r[0])], arity) for lang, group in groups.items()}
    names = sorted(SIZES, key=lambda lang: (lang is not None, (lang or "").encode()))
    root, onward = top_and_paths([trees[lang][0] for lang in names], arity)
    assert len(got) == len(rows)
    given = {r[0]: leaf(r) for r in copy}
    for lang, group in groups.items():
        for row, path in zip(sorted(group, key=lambda r: r[0]), trees[lang][1]):
            steps, folded = path + onward[names.index(lang)], given.get(row[0])
            for before, after in steps:
                folded = folded and digest(before, folded, after)
            proof = digest(*[x for s in steps for x in s])
            assert got[row[0]] == (leaf(row), trees[lang][0], root, proof, folded, folded == root)
            assert (folded == root) == (row[0] not in changed | {missing})


def test_repeated_rows_one_row_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "en", "a"), (1, "en", "a"), (1, "en", "b"), (None, None, None)], "doc_id long, lang string, text string")
    columns = table.columns
    assert [r.verified for r in verify_rows(build_manifest(table, columns, "lang", "doc_id"), table).collect()] == [True] * 4
    one = table.where("text = 'b'")
    only = verify_rows(build_manifest(one, columns, "lang", "doc_id"), one).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof_sha256 == digest()
    none = table.limit(0)
    assert verify_rows(build_manifest(none, columns, "lang", "doc_id"), none).count() == 0
    with pytest.raises(ValueError):
        build_manifest(table, columns, "lang", "doc_id", arity=1)
