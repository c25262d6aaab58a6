"""Small made-up documents with the faults of real ones, and a helper to load them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts: list[tuple[int | None, str | None]], source: str = "web"):
    rows = [(i, t, "en", source, len(t or "")) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(("ba", "ko", "mi", "tu", "re")) for _ in range(1 + rng.randrange(vocabulary) % 4))
                    for _ in range(words))


def odd_texts(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Copies, shared passages, runs of one word, periodic and short texts, nulls, and repeated ids."""
    rng = random.Random(seed)
    shared = prose(1000 + seed, 90)
    out: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, "one"), (4, "  \n\t "), (None, prose(7, 80))]
    for i in range(5, 25):
        body = prose(seed * 100 + i, rng.randrange(20, 160))
        out.append((i, body[:len(body) // 2] + " " + shared[rng.randrange(60):len(shared) - rng.randrange(60)] + "\n" + body))
    out += [(30, out[6][1]), (31, out[6][1]), (32, prose(7, 80)), (33, "la " * 300), (34, "x " + "la " * 120 + "y"),
            (35, "a b " * 130), (36, "b a " * 70 + "é" * 150), (37, "é" * 260), (20, prose(99, 70)), (21, out[9][1])]
    edited = out[8][1].split()
    edited[len(edited) // 2] = "changed"
    return [*out, (38, " ".join(edited)), (6, out[6][1]), (6, out[6][1])]
