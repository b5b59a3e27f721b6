"""Counts that describe the form of a text: words, symbols, capitals, repeated lines and repeated word runs."""

from __future__ import annotations

import numpy as np

from seriescast.llm.textbatch import Words, mix, windows

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals", "n_marks", "n_digits", "n_distinct_words", "n_lines")


def byte_marks(values: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=np.uint8)
    table[list(values)] = 1
    return table


def own(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Keys that differ between texts."""
    return mix(keys + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def text_counts(found: Words) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text of a batch.

    ``word_chars`` are code points inside words.  ``n_dup_lines`` are lines with a word that equal an
    earlier line of the text.  ``n_repeat_words`` are words inside runs of three that the text has
    twice or more, the first such run included.  Letters and capitals are ASCII letters.
    """
    texts = len(found.first) - 1
    buffer, text = found.buffer, found.text_of_word()
    whole = np.ones(256, dtype=np.uint8)
    whole[0x80:0xC0] = 0
    whole[list(b" \t\n\v\f\r")] = 0
    capitals = bytes(range(65, 91))
    out = {
        "n_words": np.diff(found.first),
        "word_chars": found.sums(whole[buffer]),
        "n_symbols": found.sums(byte_marks(SYMBOLS)[buffer]),
        "n_letters": found.sums(byte_marks(capitals + capitals.lower())[buffer]),
        "n_capitals": found.sums(byte_marks(capitals)[buffer]),
        "n_marks": found.sums(byte_marks(b".,;:!?'\"()-")[buffer]),
        "n_digits": found.sums(byte_marks(b"0123456789")[buffer]),
    }
    feeds = np.flatnonzero(buffer == 10)
    starts, ends = feeds[:-1] + 1, feeds[1:]
    worded = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[worded], ends[worded]
    line_text = np.searchsorted(found.begins, starts, side="right") - 1
    _, first = np.unique(own(found.hasher(buffer, starts, ends), line_text), return_index=True)
    out["n_lines"] = np.bincount(line_text, minlength=texts)
    out["n_dup_lines"] = out["n_lines"] - np.bincount(line_text[first], minlength=texts)
    _, first = np.unique(own(found.hashes, text), return_index=True)
    out["n_distinct_words"] = np.bincount(text[first], minlength=texts)
    runs, at = windows(found, 3)
    runs = own(runs, text[at])
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    repeated = np.zeros(len(found.hashes), dtype=np.uint8)
    for places in (at[order[1:][same]], at[order[:-1][same]]):
        for k in range(3):
            repeated[places + k] = 1
    out["n_repeat_words"] = found.sums_of_words(repeated)
    return out
