"""Small document tables for the tests. All texts are made up; some are deliberately odd."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size string, digest string"
SYLLABLES = {"en": ["the", "ing", "tion", "er", "and", "ly", "sh"], "de": ["der", "ung", "sch", "keit", "ver", "ich", "ö"]}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    parts = SYLLABLES[lang]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


def rows(count: int = 60, seed: int = 1) -> list[tuple]:
    """Random texts with a shared passage, exact and near copies, and odd rows at the end.

    The columns after ``n_chars`` clash with names that the operators use inside.
    """
    rng = random.Random(seed)
    passages = {lang: sentence(rng, lang, 40) for lang in SYLLABLES}
    made = []
    for i in range(count):
        lang = rng.choice(["en", "en", "de"])
        text = sentence(rng, lang, rng.randint(5, 80))
        if i % 7 == 0:
            text = f"{text}\n{passages[lang]} {sentence(rng, lang, 5)}"
        if i % 10 == 9:
            text = made[i - 4][1].replace(" ", "  ")
        made.append((i, text, lang, f"s{i % 3}" if i % 2 else "s0"))
    made += [(count, None, None, None), (count + 1, "", "en", None), (count + 2, " \t\n", None, "s9"), (count + 3, "123 !?", "de", "s1"),
             (None, "an id is missing here and this text is long enough to count", "en", "s1"), (3, made[3][1], made[3][2], made[3][3]),
             (count + 4, "word " * 20_000, "en", "s2"), (count + 5, "a" * 700, "en", "s2")]
    return [(i, t, la, s, len(t or ""), "x", "y", "z") for i, t, la, s in made]
