"""Small made-up document tables for the corpus tests, and plain word splitting to compare with."""

from __future__ import annotations

import random
import re

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, source string, version string, hits long, row string"


def table(spark, rows):
    """Rows of (doc_id, text), with further columns whose names the operators also use inside."""
    full = [(i, t, "en" if (i or 0) % 2 else "de", None if (i or 0) % 5 == 0 else f"s{(i or 0) % 3}", "v", 1, "r") for i, t in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd_rows(seed: int, n: int = 150, alphabet: str = "abcdE", longest: int = 60) -> list[tuple[int | None, str | None]]:
    """Random texts that share pieces, with repeated rows and ids, nulls, blanks and one very long text."""
    rng = random.Random(seed)
    rows: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, " \t\n "), (4, "é"), (None, "a b c d e f g h i j k l")]
    for i in range(10, 10 + n):
        words = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 2))) for _ in range(rng.randint(0, longest))]
        if i > 20 and rng.random() < 0.4:
            piece = (rng.choice(rows)[1] or "").split()
            at = rng.randint(0, len(piece))
            words[3:3] = piece[at:at + 25]
        rows.append((i, rng.choice((" ", "  ", "\n")).join(words)))
    rows.append((5_000, " ".join(rng.choice("abcdefgh") for _ in range(120_000))))
    return rows + [rows[-5], rows[12], (12, "another text under the same id")]
