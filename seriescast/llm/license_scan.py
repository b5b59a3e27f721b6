"""Licence statements in texts: exact phrases, and runs of words that hold nearly all words of a known statement.

The second search is a set-similarity join between a short list of templates and overlapping blocks of
each text's words, whatever its line breaks.  The words of each template are ordered from the rarest in
the corpus to the most common.  A block can reach the threshold only if it holds one of the template's
first few words (prefix), has enough distinct words (length), and enough of the template remains from
the first shared word on (position); only blocks that pass are compared in full, and only in texts that
hold enough of the template's words at all.  Everything runs as built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence beyond doubt, with the licence's label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Statements by which works usually declare their licence, in the wording that the licences recommend.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under a creative commons attribution license": "cc-by",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution noncommercial license": "cc-by-nc",
    "licensed under a creative commons attribution noderivatives license": "cc-by-nd",
    "licensed under a creative commons attribution sharealike license": "cc-by-sa",
    "licensed under a creative commons attribution noncommercial sharealike license": "cc-by-nc-sa",
    "licensed under the gnu general public license version 2": "gpl-2",
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the gnu lesser general public license version 2 1": "lgpl-2",
    "licensed under the gnu lesser general public license version 3": "lgpl-3",
    "licensed under the gnu affero general public license version 3": "agpl-3",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "subject to the terms of the mozilla public license version 2 0": "mpl-2",
}


def _words(text: Column) -> Column:
    return F.split(text, NOT_WORD)


def _literal_array(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def word_frequencies(texts: DataFrame, text: Column, vocabulary: list[str]) -> dict[str, int]:
    """How many texts hold each word of a short vocabulary; at most one row per word reaches the driver."""
    found = texts.select(F.explode(F.array_intersect(_words(text), _literal_array(vocabulary))).alias("word"))
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def _phrase_places(phrase: str, words: Column) -> Column:
    """Zero-based places where the words of a phrase stand one after another."""
    parts = phrase.split(" ")

    def here(i: Column) -> Column:
        same = F.lit(True)
        for k, part in enumerate(parts):
            same = same & (F.get(words, i + k) == part)
        return same

    places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.coalesce(here(i), F.lit(False)))
    rarest = max(parts, key=len)
    return F.when(F.array_contains(words, rarest), places).otherwise(F.array().cast("array<int>"))


def template_index(templates: Mapping[str, str], frequency: Mapping[str, int], threshold: float) -> list[dict[str, Column]]:
    """Each template's label, its words from the rarest on, those that a match can't all lack, and its limits.

    ``others`` are the words that only more specific templates add to this one's.  ``must`` are the words that no
    match can lack: numbers, and what this one adds to less specific templates.
    """
    sets = {template: set(template.split(" ")) for template in templates}
    rows = []
    for template, label in templates.items():
        ordered = sorted(sets[template], key=lambda w: (frequency.get(w, 0), w))
        need = math.ceil(threshold * len(ordered) - 1e-9)
        others = sorted(set().union(*(s - sets[template] for s in sets.values() if s > sets[template])))
        must = {w for w in ordered if w.isdigit()}.union(*(sets[template] - s for s in sets.values() if s < sets[template]))
        rows.append(
            {
                "label": F.lit(label),
                "words": _literal_array(ordered),
                "prefix": _literal_array(ordered[: len(ordered) - need + 1]),
                "others": _literal_array(others).cast("array<string>"),
                "must": _literal_array(sorted(must)).cast("array<string>"),
                "need": F.lit(need),
                "length": F.lit(2 * len(template.split(" "))),
            }
        )
    return rows


def _containment(template: dict[str, Column], words: Column) -> Column:
    """The largest share of the template's words in one block of the text, null where none reaches the threshold.

    A block is twice as long as the template and begins at any of its words, so that it holds every
    statement with up to as many words put in between.  A block is that of a more specific template if
    one of the words which that adds stands before the last of this one's.
    """
    size = F.size(template["words"])

    def shared(block: Column) -> Column:
        return F.size(F.array_intersect(block, template["words"]))

    def passes(block: Column) -> Column:
        first = F.array_min(F.transform(F.array_intersect(block, template["prefix"]), lambda w: F.array_position(template["words"], w)))
        return F.arrays_overlap(block, template["prefix"]) & (F.size(block) >= template["need"]) & (size - first + 1 >= template["need"])

    def own(block: Column) -> Column:
        end = F.array_max(F.transform(template["words"], lambda w: F.array_position(block, w)))
        other = F.exists(template["others"], lambda w: F.array_position(block, w).between(1, end))
        return ~other & (F.size(F.array_except(template["must"], block)) == 0)

    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.array_contains(template["words"], F.get(words, i)))
    blocks = F.transform(starts, lambda i: F.array_distinct(F.slice(words, i + 1, template["length"])))
    found = F.filter(blocks, lambda block: passes(block) & (shared(block) >= template["need"]) & own(block))
    return F.array_max(F.transform(found, shared)) / size


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Find licence statements in every text.

    Words are runs of letters, digits and non-ASCII characters, A-Z taken as a-z.  ``phrases`` maps
    words in sequence to labels; ``templates`` maps statements to labels, found where a run of at most
    twice as many words holds ``threshold`` of their distinct words.  Where one statement has all words of
    another, as that of the Lesser GPL has of the GPL's, a place counts for the more specific one only; numbers, such as versions, have to be there.  Returns the id, ``n_words``, ``places`` (where phrases
    begin, counted in words from 0), ``base_labels`` and ``labels`` (sorted arrays, of the phrases
    alone and of both searches) and ``score`` (1 with a phrase, else the largest share of a template
    that reached the threshold, else 0), one row per input row.  Null texts count as empty: no words,
    no labels.  Other columns are left out.
    """
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER)
    vocabulary = sorted({w for t in templates for w in t.split(" ")})
    frequency = word_frequencies(docs, text, vocabulary)
    rows = docs.select(F.col(id_col), text.alias("_text"))
    rows = rows.withColumn("_words", _words(F.col("_text")))
    words = F.col("_words")
    lead = (F.get(words, F.lit(0)) == "").cast("int")
    trail = ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")
    rows = rows.withColumn("n_words", (F.size(words) - lead - trail).cast("long")).withColumn("_lead", lead)
    for k, phrase in enumerate(phrases):
        rows = rows.withColumn(f"_at{k}", _phrase_places(phrase, words))
    rows = rows.withColumn("_known", F.array_intersect(words, _literal_array(vocabulary)))
    shares = []
    for template in template_index(templates, frequency, threshold):
        # Most texts lack words of every template, and these tests alone run on them.
        likely = F.size(F.array_intersect(F.col("_known"), template["words"])) >= template["need"]
        likely = likely & (F.size(F.array_except(template["must"], F.col("_known"))) == 0)
        shares.append(F.when(likely, F.struct(template["label"].alias("label"), _containment(template, words).alias("share"))))
    rows = rows.withColumn("_found", F.filter(F.array(*shares), lambda t: t["share"].isNotNull()))
    places = F.concat(*[F.col(f"_at{k}") for k in range(len(phrases))])
    base = F.array_compact(F.array(*[F.when(F.size(f"_at{k}") > 0, F.lit(v)) for k, v in enumerate(phrases.values())]))
    more, best = F.col("_found.label"), F.coalesce(F.array_max("_found.share"), F.lit(0.0))
    return rows.select(
        id_col,
        "n_words",
        F.array_sort(F.transform(places, lambda i: (i - F.col("_lead")).cast("long"))).alias("places"),
        F.array_sort(F.array_distinct(base)).alias("base_labels"),
        F.array_sort(F.array_union(base, more)).alias("labels"),
        F.when(F.size(places) > 0, F.lit(1.0)).otherwise(best).alias("score"),
    )
