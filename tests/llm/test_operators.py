"""The corpus operators against brute-force versions, on made-up rows that include odd ones."""

from __future__ import annotations

import gzip
import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from corpus import SCHEMA, rows
from pyspark.sql import functions as F

from panelfill.llm import exact_dedup, language, mixing, packing, scoring, sharding, simhash, suffix_dedup, topk, warc
from panelfill.llm.components import components

ROWS = rows()
TEXTS = [(r[0], r[1] or "") for r in ROWS]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "docs")
    spark.createDataFrame(ROWS, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def sort_id(doc_id):
    return math.inf if doc_id is None else doc_id


def by_id(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_exact_copies(docs, none):
    groups = defaultdict(list)
    for i, text in TEXTS:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(i)
    expected = Counter()
    for text, ids in groups.items():
        keep = min(ids, key=sort_id)
        for n, i in enumerate(sorted(ids, key=sort_id)):
            expected[i, keep, len(ids), n == 0, hashlib.sha256(text.encode()).hexdigest()] += 1
    found = exact_dedup.find_copies(docs).withColumn("hex", F.lower(F.hex("digest")))
    assert by_id(found, "id", "keep_id", "group_size", "kept", "hex") == expected
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.find_copies(none).count() == 0


def test_hash_is_minimal_and_perfect():
    words = np.random.default_rng(0).integers(0, 1 << 63, (5_000, 4), dtype=np.uint64)
    sizes, bits = exact_dedup.build_hash(words)
    assert sorted(exact_dedup.slots_of(words, sizes, bits)) == list(range(5_000))


def test_language_of_held_out_texts(spark, docs, none):
    model = language.train(docs.where("doc_id % 4 != 2"))
    found = docs.select("doc_id", "text", "lang", language.detect(docs, "text", model).alias("f")).collect()
    assert len(found) == len(ROWS)
    for r in found:
        assert 0 <= r.f.score <= 1
        if not any(c.isalpha() for c in r.text or ""):
            assert r.f.lang_pred == "und" and r.f.score == 0
        elif r.doc_id is not None and r.doc_id % 4 == 2 and r.doc_id < 60:
            assert r.f.lang_pred == r.lang
    # Without the shared passages and the row that repeats one word.
    model = language.train(docs.where("doc_id < 60 and doc_id % 7 != 0"))
    english, german = (" ".join(r[1] for r in ROWS[:60] if r[2] == lang and r[0] % 7) for lang in ("en", "de"))
    length = min(len(english), len(german))
    english, german = english[:length], german[:length]
    share = dict(zip(model.names, model.proportions(f"{english} {german}")))
    assert abs(share["en"] - 0.5) < 0.1 and abs(share["de"] - 0.5) < 0.1
    empty = language.train(none)
    assert {r.f.lang_pred for r in docs.select(language.detect(docs, "text", empty).alias("f")).collect()} == {"und"}


def test_shards_are_even_gapless_and_reproducible(docs, none):
    first = sharding.shard_rows(docs, 5)
    found = first.groupBy("shard").agg(F.count("*").alias("n"), F.collect_set("slot").alias("slots")).collect()
    assert max(r.n for r in found) - min(r.n for r in found) <= 1
    assert all(sorted(r.slots) == list(range(r.n)) for r in found)
    key = ("doc_id", "text", "shard", "slot")
    assert by_id(first, *key) == by_id(sharding.shard_rows(docs.repartition(7), 5), *key)
    assert by_id(first, *key) != by_id(sharding.shard_rows(docs, 5, seed=1), *key)
    assert sharding.shard_rows(none, 5).count() == 0


@pytest.mark.parametrize("rows_in_table", [1, 2, 3, 17, 1_000, 5_003])
def test_permutation_is_a_bijection(spark, rows_in_table):
    found = spark.range(rows_in_table).select(sharding.permuted(F.col("id"), rows_in_table, 3).alias("p")).collect()
    assert sorted(r.p for r in found) == list(range(rows_in_table))


def earlier_bytes(length):
    """For each row, the bytes left after removing every string that starts earlier, one by one."""
    seen, result = set(), []
    for i, text in sorted(TEXTS, key=lambda r: sort_id(r[0])):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            part = data[start:start + length]
            gone[start:start + length] |= part in seen
            seen.add(part)
        spans = int(np.sum(np.diff(np.concatenate([[0], gone.astype(int)])) > 0))
        result.append((i, len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone])))
    return Counter(result)


def test_repeated_strings(docs, none):
    found = suffix_dedup.remove_repeats(docs, 100).collect()
    assert Counter((r.id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == earlier_bytes(100)
    assert sum(r.n_removed for r in found) > 5_000
    assert suffix_dedup.remove_repeats(none, 100).count() == 0


def test_strings_around_a_frequent_passage_are_dealt_out(docs, spark):
    found = suffix_dedup.remove_repeats(docs, 100, frequent=2).collect()
    assert Counter((r.id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == earlier_bytes(100)
    # Made-up rows: one passage, followed by a text of its own in each.
    passage = "".join(chr(97 + i * i % 23) for i in range(90))
    rows = pd.DataFrame({"row": range(60), "id": range(60), "text": [f"{passage}{hashlib.sha256(bytes([i])).hexdigest()}" for i in range(60)]})
    cores = np.unique(suffix_dedup.Chunk(rows, 100).runs()[3]).tobytes()
    sent = suffix_dedup._candidates(100, 50)((0,), rows, pd.DataFrame({"cores": [cores], "frequent": [cores]}))
    assert len(sent) == 50 and max(map(len, sent["runs"])) < sum(map(len, sent["runs"])) / 10


def test_runs_with_equal_hashes_are_told_apart_by_their_bytes(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_whole_hashes", lambda text, first, count, length: np.zeros(len(first), np.uint64))
    rng = random.Random(8)  # made-up texts around one passage, some of them copies
    own, passage = (lambda: "".join(rng.choices("abcdef", k=45))), "".join(rng.choices("ghijkl", k=60))
    texts = [f"{own()}{passage}{own()}" for _ in range(20)]
    texts += texts[:5] + [t[20:] for t in texts[5:9]] + texts[:3]
    seen, kept = set(), []
    for text in texts:
        gone = set()
        for i in range(len(text) - 99):
            gone |= set(range(i, i + 100)) if text[i:i + 100] in seen else set()
            seen.add(text[i:i + 100])
        kept.append("".join(c for i, c in enumerate(text) if i not in gone).encode())
    rows = pd.DataFrame({"row": range(len(texts)), "id": range(len(texts)), "text": texts})
    chunks, parts = {0: rows[:12], 1: rows[12:]}, 4
    cores = np.unique(suffix_dedup.Chunk(rows, 100).runs()[3]).tobytes()
    sent = pd.concat([suffix_dedup._candidates(100, parts)((k,), c, pd.DataFrame({"cores": [cores], "frequent": [b""]})) for k, c in chunks.items()])
    cuts = pd.concat([suffix_dedup._find_repeats(100)(group) for _, group in sent.groupby("part")])
    found = [suffix_dedup._cut(100)(c, cuts[cuts["chunk"] == k]) for k, c in chunks.items()]
    assert pd.concat(found)["kept"].tolist() == kept


def test_suffixes_sort_as_bytes_do():
    rng = np.random.default_rng(5)
    data = rng.integers(97, 99, 3_000).astype(np.uint8)
    data[1_000:1_500] = data[:500]
    text, suffixes = suffix_dedup.HashedText(data), np.arange(2_900)
    order = suffix_dedup.sort_suffixes(text, suffixes, np.zeros(2_900, int), 100)
    raw = data.tobytes()
    assert [int(i) for i in order] == sorted(range(2_900), key=lambda i: (raw[i:i + 100], i))


def test_mixture_meets_its_targets(docs, none):
    sized = docs.select("doc_id", "source", F.when(F.col("doc_id") % 5 == 0, 0).otherwise(F.col("n_chars")).alias("size"))
    found = mixing.words_taken(*mixing.mix(sized, block_words=64)).collect()
    assert len(found) == len(ROWS)
    targets, taken, sizes = {}, Counter(), Counter()
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        targets[r.source], taken[r.source], sizes[r.source] = r.target, taken[r.source] + r.taken, sizes[r.source] + r.size
    assert all(taken[s] == math.floor(targets[s]) and targets[s] <= 3 * sizes[s] + 1e-6 for s in targets)
    assert None in targets and math.isclose(sum(targets.values()), sum(sizes.values()))
    again = mixing.words_taken(*mixing.mix(sized.repartition(5), block_words=64))
    assert Counter((r.doc_id, r.taken) for r in found) == by_id(again, "doc_id", "taken")
    assert mixing.words_taken(*mixing.mix(none.select("doc_id", "source", F.col("n_chars").alias("size")))).count() == 0


def plain_simhash(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_copies(docs, none):
    prints = [plain_simhash(t) for _, t in TEXTS]
    label = list(range(len(prints)))
    for _ in label:
        label = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    least = {g: min((TEXTS[i][0] for i, x in enumerate(label) if x == g), key=sort_id) for g in set(label)}
    expected = Counter((i, p - (1 << 64) * (p >> 63), least[g]) for (i, _), p, g in zip(TEXTS, prints, label))
    assert by_id(simhash.near_groups(docs), "id", "fingerprint", "component_id") == expected
    assert simhash.near_groups(none).count() == 0


def test_gray_index_links_what_brute_force_links():
    rng = np.random.default_rng(3)
    prints = np.unique(np.concatenate([rng.integers(0, 1 << 63, 300, dtype=np.uint64), np.uint64(99) ^ (
        np.uint64(1) << rng.integers(0, 60, (400, 3), dtype=np.uint64)).sum(axis=1, dtype=np.uint64)]))
    index = simhash.GrayIndex(np.zeros(len(prints), np.int64), prints)
    root = index.link(3)
    near = np.bitwise_count(index.prints[:, None] ^ index.prints[None]) <= 3
    label = np.arange(len(prints))
    while (new := np.array([label[n].min() for n in near])).tolist() != label.tolist():
        label = new
    assert (root == label).all()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_packing_loses_no_token(docs, none, tokenizer_file):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file)
    expected = Counter((i, tuple([*plain.encode(t, add_special_tokens=False).ids, 2])) for i, t in TEXTS if i != 3)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, tokenizer_file, size=256).collect():
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id != 3:
            pieces[r.doc_id].append((r.start, r.ids))
    assert Counter((i, tuple(t for _, ids in sorted(p) for t in ids)) for i, p in pieces.items()) == expected
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= 256 and int(ends[-1]).bit_count() == 1
    assert packing.pack(none, tokenizer_file).count() == 0


def test_token_ids_equal_the_library(tokenizer_file):
    tokenizer = packing.WordTokenizer(Path(tokenizer_file).read_text())
    characters = [chr(i) for i in range(0x11000) if not 0xD800 <= i < 0xE000]
    texts = [None, "", " \t", "Don't stop, it's 12:30 <|endoftext|> <|ENDOFTEXT|>!", "E\u0301te\u0301 \u0130x \u03a3\u03a3 \u1100\u1161", "a" * 500,
             *characters, *[f"a{c}B1{c}{c}" for c in characters]]
    expected = [np.array([*e.ids, 2], "<u4").tobytes() for e in
                tokenizer.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert tokenizer.encode(pa.array(texts, pa.string()), 2).to_pylist() == expected
    assert len(tokenizer.encode(pa.array([], pa.string()), 2)) == 0


def test_all_terms_of_a_seed_count():
    rng = np.random.default_rng(6)
    documents = [rng.integers(0, 400, rng.integers(5, 300)).astype("<u4") for _ in range(50)]
    documents += [rng.integers(400, 4_000, 300).astype("<u4") for _ in range(50)]
    weights, mean = rng.random(4_000) + 0.1, np.mean([len(d) for d in documents])
    shard, unused = packing.Shard(documents, weights, mean), np.ones(100, bool)
    for seed in (0, 70):
        expected = [sum(weights[t] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(d) / mean)) for t, n in Counter(d.tolist()).items()
                        if t in documents[seed]) for d in documents]
        assert shard.neighbours(seed, unused).tolist() == sorted(np.flatnonzero(expected), key=lambda i: -expected[i])


def test_scores_against_word_counts(docs, none):
    is_training = F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True))
    known = [(i, [*t.encode().lower().split(), None], i is None or i % 5 != 0) for i, t in TEXTS]
    counts = Counter(w for _, words, trained in known if trained for w in words)
    total, kinds = sum(counts.values()), len(counts)
    expected = sorted((sort_id(i), len(w), sum(counts[x] > 0 for x in w), total, round(sum(
        math.log10((counts[x] + 0.1) / (total + 0.1 * (kinds + 1))) for x in w), 3)) for i, w, _ in known)
    found = scoring.score_texts(docs, is_training).collect()
    assert sorted((sort_id(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in found) == expected
    assert all(r.score < 0 for r in found)
    assert scoring.score_texts(none, is_training).count() == 0


def test_scores_equal_those_of_an_undivided_trie(docs):
    learned = [t for i, t in TEXTS if i is not None and i % 3]
    trie = scoring.ContextTrie(*np.unique(scoring.byte_strings(scoring.joined(learned), 5)[0], return_counts=True), 5)
    expected = sorted((sort_id(i), trie.log10(scoring.byte_strings(scoring.joined([t]), 5)[0]).sum()) for i, t in TEXTS)
    found = sorted((sort_id(r.doc_id), r.score) for r in scoring.score_texts(docs, F.col("doc_id") % 3 != 0).collect())
    assert [i for i, _ in found] == [i for i, _ in expected]
    assert np.allclose([s for _, s in found], [s for _, s in expected], rtol=1e-5)


def test_byte_probabilities_add_up_to_one():
    strings, _ = scoring.byte_strings(scoring.joined([t for _, t in TEXTS[:40]]), 3)
    trie = scoring.ContextTrie(*np.unique(strings, return_counts=True), 3)
    for context in (b"the", b"\x00\x00\x00", b"qqq", b"ing", b"zth"):
        start = np.uint64(int.from_bytes(context, "big") << 8)
        assert math.isclose((10 ** trie.log10(start + np.arange(256, dtype=np.uint64))).sum(), 1, rel_tol=1e-6)


def test_top_scores(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(size=8).round(2).tolist()) for i in range(700)]
    vectors += [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (903, vectors[5][1]), (None, vectors[5][1]), vectors[100]]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    points = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in vectors[:700] + [vectors[703]]}
    expected = sorted((q, n + 1, i, s) for q in range(0, 700, 100) for n, (s, i) in enumerate(
        sorted(((int(points[q] @ p), i) for i, p in points.items() if i != q), key=lambda x: (-x[0], x[1]))[:10]))
    assert sorted(tuple(r) for r in topk.nearest(df, F.col("vec_id") % 100 == 0).collect()) == expected
    assert topk.nearest(df.limit(0), F.lit(True)).count() == 0


def response(body: str, uri: str = "http://made.up/a/") -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Made: up\r\n\r\n{body}".encode()
    return (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: {uri}\r\n"
            f"WARC-Payload-Digest: sha1:MADEUP\r\nContent-Length: {len(http)}\r\n\r\n").encode() + http + b"\r\n\r\n"


def test_archive_derivatives(spark, tmp_path):
    page = "<title>A &amp; B</title><script>no()</script><p>One <b>bold</b> word</p><a href='c?d'>link</a>"
    records = [(1, response(page)), (2, None), (3, b"no record"), (4, response(""))]
    found = warc.derive(spark.createDataFrame(records, "page long, record binary"), "page").collect()
    assert Counter(r.id for r in found) == {1: 2, 4: 2}
    for r in found:
        first, headers, block = warc.read_headers(bytes(r.record))
        assert warc.header(headers, "WARC-Refers-To") == r.refers_to == "<urn:uuid:1>" and r.source_digest == "sha1:MADEUP"
        assert block == r.content.encode() + b"\r\n\r\n" and int(warc.header(headers, "Content-Length")) == len(r.content.encode())
    text, fields = (next(r for r in found if r.id == 1 and r.warc_type == kind) for kind in ("conversion", "metadata"))
    assert text.content == "One bold word\nlink"
    for line in ("title: A & B", "outlink: http://made.up/a/c?d", "http-header-x-made: up", f"conversion: {text.record_id}"):
        assert line in fields.content.split("\r\n")
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip.compress(response(p)) for p in ("a", "b")))
    read = warc.read_archives(spark, str(tmp_path)).orderBy("number").collect()
    assert [bytes(r.record) + b"\r\n\r\n" for r in read] == [response("a"), response("b")]


def test_page_reading_is_linear_and_whole():
    title, text, links = warc.read_page("a < b<!-- <a href=no> --><SCRIPT>x</script ><h1>T</h1><a title=x href = \"u\">v</a> &lt;p&gt;<style>rest")
    assert (title, text, links) == (None, "a < b\nT\nv <p>rest", ["u"])
    for opening in ("<script>", "<!--", "<a ", "<title", "<title>", "<"):
        started = time.process_time()
        warc.read_page(opening * 200_000)
        assert time.process_time() - started < 10


def test_encoded_bodies():
    page, packed = "<p>made up</p>".encode(), zlib.compressobj(wbits=-zlib.MAX_WBITS)
    halves = gzip.compress(page[:5]) + gzip.compress(page[5:])
    chunked = b"".join(b"%x;note\r\n%s\r\n" % (len(halves[i:i + 9]), halves[i:i + 9]) for i in range(0, len(halves), 9)) + b"0\r\n\r\n"
    for body, headers in ((page, []), (halves, [("content-encoding", "gzip")]), (page, [("Content-Encoding", "gzip")]),
                          (packed.compress(page) + packed.flush(), [("Content-Encoding", "deflate")]),
                          (chunked, [("Transfer-Encoding", "chunked"), ("Content-Encoding", "gzip")])):
        assert warc.decoded_body(body, headers) == (page.decode(), None)
    assert warc.decoded_body(b"\x0b\x02\x80", [("Content-Encoding", "br")]) == ("", "br")
