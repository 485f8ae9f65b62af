"""What the corpus jobs return, against plain Python over the same rows; all rows are made up."""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict

import pytest
from corpus import SCHEMA, rows

from panelfill.llm import jobs

ROWS = rows(80, seed=9) + [(500, "ends in a line sign \u0085", "en", "s1", 1, "", "", ""), (501, "two signs  ", "de", "s7", 1, "", "", "")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(ROWS, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def fold(doc_id, folds):
    return 0 if doc_id is None else zlib.crc32(str(doc_id).encode()) % folds


def test_mixture_sizes_and_targets(spark, folder):
    sizes, weights = defaultdict(int), {}
    for _, text, _, source, *_ in ROWS:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or ""))):
        weights[source] = 1 + i % 3
    targets, capped, total = {}, {}, sum(sizes.values())
    while len(targets) < len(sizes):  # share out what is left until no source gets over three times its size
        left, open_weights = total - sum(capped.values()), sum(w for s, w in weights.items() if s not in capped)
        targets = capped | {s: left * w / open_weights for s, w in weights.items() if s not in capped}
        over = {s: 3 * sizes[s] for s in targets if s not in capped and targets[s] > 3 * sizes[s]}
        if over:
            capped, targets = capped | over, {}
    found = jobs.source_mixture(spark, folder).collect()
    assert sorted(r.size for r in found) == sorted(len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in ROWS)
    for r in found:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, targets[r.source], rel_tol=1e-6, abs_tol=1e-6)


def test_folds_and_checksums(spark, folder):
    for r in jobs.shuffled_shards(spark, folder).collect():
        texts = [(t or "").encode() for i, t, *_ in ROWS if i == r.doc_id]
        assert (r.size, r.text_crc32) in {(len(t) + 1, zlib.crc32(t)) for t in texts}
    assert all(r.held_out == (fold(r.doc_id, 4) == 2) for r in jobs.languages(spark, folder).collect())
    assert all(r.held_out == (r.doc_id is not None and fold(r.doc_id, 10) == 0) for r in jobs.text_scores(spark, folder).collect() if r.doc_id is not None)
