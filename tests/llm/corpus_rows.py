"""Small documents, made up for the tests, with the odd cases that operators must stand."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "alpha river stone cloud winter paper garden silver lantern bridge copper meadow".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(words))


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Random texts with copies, near copies, shared lines, nulls, empty and long texts."""
    rng = random.Random(seed)
    shared = [sentence(rng, 6) for _ in range(4)]
    rows = []
    for doc_id in range(n):
        lines = [sentence(rng, rng.randrange(1, 30)) for _ in range(rng.randrange(1, 6))]
        lines.insert(rng.randrange(len(lines) + 1), rng.choice(shared) + rng.choice(["", " ", "\t"]))
        text = "\n".join(lines)
        if doc_id % 7 == 3:
            text = rows[rng.randrange(len(rows))][1]
        elif doc_id % 7 == 5 and rows[-1][1]:
            text = rows[-1][1].upper() if doc_id % 2 else rows[-1][1] + " end"
        rows.append((doc_id, text, rng.choice(["en", "de", None]), f"s{doc_id % 3}", len(text or "")))
    rows += [
        (n, None, None, None, None),
        (n + 1, "", "en", "", 0),
        (n + 2, "\n\n", "en", None, 2),
        (n + 3, "é ü 漢字\x1cword \x85 ###", "de", "s0", 20),
        (n + 4, sentence(rng, 5000), "en", "s0", 5000),
        (n + 5, None, None, None, None),
    ]
    return rows
