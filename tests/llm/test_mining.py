"""Phrases, quality scores and hard negatives against plain versions, on made-up rows that include odd ones."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from corpus import SCHEMA, rows
from pyspark.sql import functions as F

from panelfill.llm import negatives, phrases, quality

ROWS = rows(150, seed=4)
# Made up: phrases in each of two languages, with pieces that end in different signs, tabs and capitals.
ROWS += [(1_000 + i, f"The  Same\tfour words{'.,;:!?'[i % 6]} as ever{chr(10 + i % 4)}the same again", (None, "en")[i % 2], "s1", 1, "x", "y", "z")
         for i in range(60)]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("mining") / "docs")
    spark.createDataFrame(ROWS, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def plain_collocations(enough, most):
    total, counts = Counter(), defaultdict(Counter)
    for _, text, lang, *_ in ROWS:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    result = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= enough}
        holders = defaultdict(int)
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    holders[p[i:i + n]] = max(holders[p[i:i + n]], a)
        scored = []
        for p, a in frequent.items():
            if 100 * holders[p] < 80 * a:
                score, _, left, right = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(scored)[:most])]
    return sorted(result)


@pytest.mark.parametrize("enough, most", [(3, 2_000), (12, 5)])
def test_collocations(docs, enough, most):
    found = sorted(tuple(r) for r in phrases.collocations(docs, enough=enough, most=most).collect())
    assert found == plain_collocations(enough, most)
    assert {r[0] for r in found} >= {"und", "en"}


def test_phrases_with_one_fingerprint_come_apart(monkeypatch):
    monkeypatch.setattr(phrases.HashedText, "hashes", lambda self, starts, lengths: np.zeros(len(starts), np.uint64))
    data = phrases.pieces_of("one two, one two, one six, a bc, ab c")
    chunk = pd.DataFrame([{"chunk": 1, "lang": "en", "data": zlib.compress(data)}])
    shares = pd.concat(phrases._shares(16, 4, 2)(iter([chunk])))
    told = phrases._frequent(16, 4, 2)((int(shares["part"].iloc[0]),), shares)
    read = phrases._read(16, 4)(pa.Table.from_pandas(chunk), pa.Table.from_pandas(told))
    found = {r["phrase"]: r["n"] for r in phrases._counted(1)((pa.scalar("en"),), read).to_pylist()}
    assert found == {"one": 3, "two": 2, "six": 1, "a": 1, "bc": 1, "ab": 1, "c": 1, "one two": 2, "one six": 1, "a bc": 1, "ab c": 1}


def test_no_collocations_without_rows(docs):
    assert phrases.collocations(docs.limit(0)).count() == 0


def noisy(rng, text):
    """Made-up bad texts: signs behind each word, shouting, or one word again and again."""
    words = text.split()
    return rng.choice([" ".join(w + "$$$" for w in words), text.upper() + "!!", " ".join(words[:1] * len(words))])


def test_quality_of_unseen_texts(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(2, 9))) for _ in range(900)]
    made = []
    for i in range(1_500):
        text = ". ".join(" ".join(rng.choices(vocabulary, k=rng.randint(4, 12))).capitalize() for _ in range(rng.randint(2, 9)))
        made.append((i, noisy(rng, text) if i % 5 == 1 else text, int(i % 5 != 1)))
    odd = [(None, None, 0), (None, "An id is missing here.", 1), (2_000, "", 0), (2_001, "\n \t", 0), (2_002, "word " * 90_000, 0), made[0]]
    docs = spark.createDataFrame([(i, t, 1.0, "x") for i, t, _ in made + odd], "doc_id long, text string, score double, features string")
    trusted = spark.createDataFrame([(i,) for i, _, good in made if good and i % 3 == 0] + [(None,), (0,), (9_999,)], "doc_id long")
    found = quality.score_quality(docs, trusted, F.col("doc_id") % 4 != 3).collect()
    assert len(found) == len(made) + len(odd) and all(0 <= r.score <= 1 for r in found)
    good = {i: g for i, _, g in made}
    unseen = [(r.score >= 0.3) == good[r.doc_id] for r in found if not r.trained and r.doc_id in good]
    assert len(unseen) > 300 and np.mean(unseen) > 0.97
    assert {r.score for r in quality.score_quality(docs.limit(20), trusted.limit(0), F.lit(True)).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), trusted, F.lit(True)).count() == 0


def test_class_prior_of_a_known_mixture(spark):
    def texts(count, bad):
        return [quality.features("A plain text with words. " * (1 + i % 7) if i % 10 >= bad else "@@ ## $$ " * (1 + i % 7)).tobytes() for i in range(count)]
    table = spark.createDataFrame([(t, False) for t in texts(600, 4)] + [(t, True) for t in texts(200, 0)], "features binary, trusted boolean")
    assert abs(quality.class_prior(table, quality.fit(table, None)) - (360 + 200) / 800) < 0.02


def plain_negatives(made, anchors, low, high):
    fit = sorted({(i, la, tuple(math.floor(256 * x) for x in v)) for i, v, la in made
                  if None not in (i, v, la) and all(x is not None and math.isfinite(x) for x in v)})
    width, result = max(len(v) for *_, v in fit), []
    ids, labels = (np.array([r[n] for r in fit]) for n in (0, 1))
    points = np.array([list(v) + [0] * (width - len(v)) for *_, v in fit])
    for a in np.flatnonzero(ids % anchors == 0):
        scores = points @ points[a]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[a]]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and low * scores[p] <= 100 * scores[i] <= high * scores[p]][:10]
            result += [(ids[a], ids[p], n + 1, i_, scores[p], s) for n, (i_, s) in enumerate((ids[i], scores[i]) for i in fits)]
    return sorted(tuple(map(int, r)) for r in result)


@pytest.mark.parametrize("low, high", [(30, 90), (-50, 101)])
def test_hard_negatives(spark, monkeypatch, low, high):
    monkeypatch.setattr(negatives, "BUCKET_ROWS", 50)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 12))
    made = [(i, ((centres[i % 6] + rng.normal(size=12)) * rng.choice([0.1, 1, 3])).tolist(), int(rng.integers(0, 4))) for i in range(600)]
    made += [(700, None, 1), (707, [1.0, None] * 6, 1), (714, [math.inf] * 12, 1), (721, [0.0] * 12, 2), (728, made[7][1], None),
             (735, made[7][1][:5], 1), (None, made[7][1], 1), made[70], (742, made[70][1], 3), (749, [], 0)]
    df = spark.createDataFrame([(*r, 0, 0) for r in made], "vec_id long, embedding array<double>, label int, score int, shard int")
    found = negatives.mine(df, F.col("vec_id") % 35 == 0, low=low, high=high).collect()
    assert sorted(tuple(r) for r in found) == plain_negatives(made, 35, low, high)
    assert negatives.mine(df.limit(0), F.lit(True)).count() == 0


def test_coordinates_leave_rows_out_but_none_that_counts():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(2_000, 4)) * 100
    bucket = negatives.Bucket(np.arange(2_000), np.zeros(2_000), points)
    for query in points[:20]:
        direction = query / np.linalg.norm(query)
        cosines = points @ direction / np.linalg.norm(points, axis=1)
        kept = bucket.candidates(direction, np.argsort(-np.abs(direction))[:3], 0.9)
        assert len(kept) < 600 and set(np.flatnonzero(cosines >= 0.9)) <= set(kept)
