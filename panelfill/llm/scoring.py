"""Scoring texts by prediction by partial matching, with a word frequency score beside it.

A trie of byte contexts is counted over the training texts. A byte is predicted from the longest context
that the trie holds. If it never followed that context, an escape is paid and the next shorter context is
asked, in which the bytes already ruled out don't count (symbol exclusion). Every different byte seen in a
context gives part of one count to the escape. After the empty context, all other byte values are alike.
A shorter context counts in how many longer ones a byte was new (update exclusion), as only then is it asked.

The trie holds every string of the training texts, so it grows with them and no task has it whole. All that
longer contexts know about a byte lies with the last ``SHORT + 1`` bytes before it, so the trie is dealt out by
these. Each distinct string is scored once, where its branch of the trie lies, and handed back to the texts.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfill.llm.common import groups_for, stored

#: Longest context in bytes; from 3 to 6.
ORDER = 5
#: Contexts of up to this many bytes are known to every task: at most 2**24 strings, whatever the corpus.
SHORT = 2
#: The part of a count that each byte seen in a context gives up for its escape.
DISCOUNT = 0.3
CHUNK_BYTES = 4_000_000
#: Bytes of text for each part of the keys; a part gets at most one key for each of them.
BYTES_PER_PART = 20_000_000
STRINGS_AT_ONCE = 1_000_000
END = b"\n"
ONE, BYTE = np.uint64(1), np.uint64(8)


def words_of(text: str | None) -> list[bytes]:
    """Words between white space, A-Z lowered; NULL is empty."""
    return text.encode().lower().split() if text else []


def joined(texts: list[str | None]) -> bytes:
    """The texts one after the other, each its words joined by one space and closed by a line feed."""
    return b"".join(b" ".join(words_of(t)) + END for t in texts)


def _mask(length: int) -> np.uint64:
    return np.uint64((1 << (8 * length)) - 1)


def byte_strings(data: bytes, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings of ``order + 1`` bytes that end at each byte, and each text's number of them.

    Before a text lie zero bytes.
    """
    codes = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(codes == END[0]) + 1
    sizes = np.diff(ends, prepend=0)
    single = codes.astype(np.uint64)
    strings = single.copy()
    for back in range(1, order + 1):
        strings[back:] |= single[:-back] << np.uint64(8 * back)
    for place in range(order):
        at = ends - sizes + place
        strings[at[at < len(strings)]] &= _mask(place + 1)
    return strings, sizes


class _Hashes(dict):
    """63-bit hashes by word, computed once each."""

    def __missing__(self, word: bytes) -> int:
        self[word] = xxhash.xxh64_intdigest(word) >> 1
        return self[word]


def word_keys(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A key for each token, and each text's number of tokens: its words and an end."""
    texts = [[*text.split(), END] for text in data.split(END)[:-1]]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.fromiter(map(_Hashes().__getitem__, itertools.chain.from_iterable(texts)), np.uint64, int(sizes.sum())), sizes


def _bounded(texts, size: int = CHUNK_BYTES) -> Iterator[list]:
    """Lists of items whose first element, a text, adds up to about ``size`` characters."""
    part, held = [], 0
    for item in texts:
        part.append(item)
        held += len(item[0] or "") + 1
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


class HashTable:
    """Numbers found by 64-bit keys, for whole arrays at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, (2 * len(keys)).bit_length())
        self.keys, self.values = np.full(1 << self.bits, ~np.uint64(0)), np.zeros(1 << self.bits, values.dtype)
        at, left = self._home(keys), np.arange(len(keys))
        while len(left):
            free = self.keys[at] == ~np.uint64(0)
            spots, first = np.unique(at[free], return_index=True)
            placed = np.flatnonzero(free)[first]
            self.keys[spots], self.values[spots] = keys[left[placed]], values[left[placed]]
            rest = np.ones(len(left), bool)
            rest[placed] = False
            at, left = (at[rest] + 1) & ((1 << self.bits) - 1), left[rest]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values, and which keys are there."""
        at = self._home(keys)
        there = self.keys[at] == keys
        values = self.values[at]
        left = np.flatnonzero(~there & (self.keys[at] != ~np.uint64(0)))
        at = at[left]
        while len(left):
            at = (at + 1) & ((1 << self.bits) - 1)
            held = self.keys[at]
            hit = held == keys[left]
            there[left[hit]], values[left[hit]] = True, self.values[at[hit]]
            on = ~hit & (held != ~np.uint64(0))
            at, left = at[on], left[on]
        return values, there


class ContextTrie:
    """Counts of byte strings by length, and the escape weights of each context."""

    def __init__(self, strings: np.ndarray, counts: np.ndarray, order: int, short: tuple[np.ndarray, np.ndarray] | None = None):
        """``strings`` of ``order + 1`` bytes in ascending order, and how often they occur.

        If they are a branch only, ``short`` holds the strings of ``SHORT + 1`` bytes of all branches.
        """
        self.order = order
        levels = [(strings, counts)]
        for length in range(order, 0, -1):
            given = short is not None and length == SHORT + 1
            levels.insert(0, short if given else np.unique(levels[0][0] & _mask(length), return_counts=True))
        self.edges = [HashTable(k, c.astype(np.float32)) for k, c in levels[:-1]]
        self.contexts = []  # of each length: sorted contexts, their totals, and both after exclusion one level down
        for k, (strings, seen) in enumerate(levels):
            contexts, first = np.unique(strings >> np.uint64(8), return_index=True)
            total, kinds = np.add.reduceat(seen, first) if len(first) else seen, np.diff(np.append(first, len(strings)))
            table = np.column_stack([total, kinds, np.zeros((len(contexts), 2))]).astype(np.float64)
            if k and len(contexts):
                # What the next shorter context has besides the bytes that this one has.
                below, shorter = self.contexts[-1], contexts & _mask(k - 1)
                parent = below[1][np.searchsorted(below[0], shorter)]
                known, _ = self.edges[k - 1].find(strings & _mask(k))
                table[:, 2] = parent[:, 0] - np.add.reduceat(known, first)
                table[:, 3] = parent[:, 1] - kinds
            self.contexts.append((contexts, table))
        strings, seen = levels[-1]
        contexts, table = self.contexts[-1]
        sums = table[np.searchsorted(contexts, strings >> np.uint64(8))]
        self.direct = HashTable(strings, np.log10((seen - DISCOUNT) / sums[:, 0]) if len(strings) else seen.astype(np.float64))

    def log10(self, strings: np.ndarray) -> np.ndarray:
        """Log-probability of each string's last byte after the bytes before it."""
        result, there = self.direct.find(strings)
        left = np.flatnonzero(~there)
        result[left] = self._escaping(strings[left])
        return result

    def _escaping(self, strings: np.ndarray) -> np.ndarray:
        result, left = np.zeros(len(strings)), np.arange(len(strings))
        excluded = np.full((len(strings), 2), np.nan)  # total and kinds that are left in the next context
        for k in range(self.order, -1, -1):
            contexts, table = self.contexts[k]
            if not len(contexts):
                continue
            now = strings[left] & _mask(k + 1)
            at = np.minimum(np.searchsorted(contexts, now >> np.uint64(8)), len(contexts) - 1)
            known = contexts[at] == now >> np.uint64(8)
            own = np.where(np.isnan(excluded[left]), table[at, :2], excluded[left])
            weight = own[:, 0]
            # Strings of the full length were looked up before.
            count, seen = self.edges[k].find(now) if k < self.order else (np.zeros(len(now)), np.zeros(len(now), bool))
            seen &= known
            result[left[seen]] += np.log10((count[seen] - DISCOUNT) / weight[seen])
            escape = known & ~seen & (own[:, 1] > 0)
            result[left[escape]] += np.log10(DISCOUNT * own[escape, 1] / weight[escape])
            excluded[left[known]] = table[at[known], 2:]
            left = left[~seen]
        result[left] -= np.log10(256 - (len(self.contexts[0][1]) and self.contexts[0][1][0, 1]))
        return result


def tally(keys: np.ndarray, trained: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys (below 2**63) in ascending order, and how often each occurs where ``trained`` holds."""
    marked, counts = np.unique((keys << ONE) | trained.astype(np.uint64), return_counts=True)
    keys = marked >> ONE
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[heads], np.add.reduceat(np.where(marked & ONE, counts, 0), heads)


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, their summed counts, and where each given key is among them."""
    distinct, at = np.unique(keys, return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, at, counts)
    return distinct, total, at


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers: first the lowest byte of each, then the next ones, as these are alike."""
    return zlib.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _unpacked(column: Iterable[bytes], kind: type = np.uint64) -> list[np.ndarray]:
    """The numbers in each of several ``_packed`` ones."""
    width = np.dtype(kind).itemsize
    return [np.frombuffer(zlib.decompress(p), np.uint8).reshape(width, -1).T.copy().view(kind).ravel() for p in column]


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return (((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def _split(chunk: int, part: np.ndarray, keys: np.ndarray, values: np.ndarray) -> pd.DataFrame:
    """Keys and values as one row for each part that has any."""
    order, ends = np.argsort(part, kind="stable"), np.cumsum(np.bincount(part))
    return pd.DataFrame([(chunk, p, _packed(keys[order[a:b]]), _packed(values[order[a:b]]))
                         for p, (a, b) in enumerate(zip(np.append(0, ends[:-1]), ends)) if a < b],
                        columns=["chunk", "part", "keys", "counts"])


CHUNK_SCHEMA = "chunk long, ids array<long>, trained array<boolean>, size long, data binary"
SHARE_SCHEMA = "chunk long, part long, keys binary, counts binary"
ANSWER_SCHEMA = "chunk long, part long, answers binary"
ROW_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, known_log double, score double"


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Gathers rows of ``text, id, trained`` into chunks with compressed texts."""
    number = TaskContext.get().partitionId() << 36
    for part in _bounded(r for b in batches for r in zip(b["text"], b["id"].astype(object), b["trained"])):
        data = joined([t for t, _, _ in part])
        yield pd.DataFrame([{"chunk": number, "ids": [None if pd.isna(i) else int(i) for _, i, _ in part],
                             "trained": [bool(x) for _, _, x in part], "size": len(data), "data": zlib.compress(data, 1)}])
        number += 1


def _shares(chunks: DataFrame, keys_of: Callable, parts: int) -> DataFrame:
    """Each chunk's distinct keys and their counts in training texts, cut into parts of the keys."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, trained, data in zip(batch["chunk"], batch["trained"], batch["data"]):
                keys, sizes = keys_of(zlib.decompress(data))
                keys, counts = tally(keys, np.repeat(np.asarray(trained, bool), sizes))
                yield _split(chunk, _part(keys, parts), keys, counts)

    return chunks.select("chunk", "trained", "data").mapInPandas(run, SHARE_SCHEMA)


def _handed_back(shares: pd.DataFrame, keys: list[np.ndarray], answers: np.ndarray) -> pd.DataFrame:
    """Answers to the keys of all shares as one row for each share."""
    ends = np.cumsum([len(k) for k in keys])
    return pd.DataFrame({"chunk": shares["chunk"], "part": shares["part"],
                         "answers": [_packed(answers[a:b]) for a, b in zip(np.append(0, ends[:-1]), ends)]})


def _totals(shares: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all shares in ascending order, and their counts."""
    return _merged(np.concatenate(_unpacked(shares["keys"])), np.concatenate(_unpacked(shares["counts"], np.int64)))[:2]


def _word_totals(shares: pd.DataFrame) -> pd.DataFrame:
    """Every word's count in all training texts, and once how many distinct words and tokens that is."""
    keys = _unpacked(shares["keys"])
    _, total, at = _merged(np.concatenate(keys), np.concatenate(_unpacked(shares["counts"], np.int64)))
    rest = [0] * (len(shares) - 1)
    return _handed_back(shares, keys, total[at]).assign(distinct=[int((total > 0).sum()), *rest], tokens=[int(total.sum()), *rest])


def _string_logs(shares: DataFrame, order: int, parts: int) -> DataFrame:
    """Answers every share of strings with the log10 probability of each string's last byte."""
    spark = shares.sparkSession

    def by_context(shares: pd.DataFrame) -> pd.DataFrame:
        strings, total = _totals(shares)
        return _split(0, _part((strings >> BYTE) & _mask(SHORT + 1), parts), strings, total)

    def branch(shares: pd.DataFrame) -> pd.DataFrame:
        strings, total = _totals(shares)
        return pd.DataFrame([{"keys": _packed(strings), "counts": _packed(total)}])

    def short_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for strings, counts in zip(_unpacked(batch["keys"]), _unpacked(batch["counts"], np.int64)):
                longer = np.unique(strings[counts > 0] & _mask(SHORT + 2))
                found, n = np.unique(longer & _mask(SHORT + 1), return_counts=True)
                yield pd.DataFrame({"string": found.astype(np.int64), "n": n})

    branches = stored(shares.groupBy("part").applyInPandas(by_context, SHARE_SCHEMA)
                      .groupBy("part").applyInPandas(branch, "keys binary, counts binary"), "trie-branches")
    found = (branches.mapInPandas(short_strings, "string long, n long").groupBy("string").agg(F.sum("n").alias("n"))
             .toPandas().sort_values("string"))
    short = spark.sparkContext.broadcast((found["string"].to_numpy(np.uint64), found["n"].to_numpy(np.int64)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for strings, counts in zip(_unpacked(batch["keys"]), _unpacked(batch["counts"], np.int64)):
                trie = ContextTrie(strings[counts > 0], counts[counts > 0], order, short.value)
                logs = np.concatenate([trie.log10(strings[i:i + STRINGS_AT_ONCE]) for i in range(0, len(strings), STRINGS_AT_ONCE)])
                yield _split(0, _part(strings, parts), strings, logs.astype(np.float32))

    def hand_back(shares: pd.DataFrame, scored: pd.DataFrame) -> pd.DataFrame:
        strings, logs = np.concatenate(_unpacked(scored["keys"])), np.concatenate(_unpacked(scored["counts"], np.float32))
        ascending, keys = np.argsort(strings), _unpacked(shares["keys"])
        return _handed_back(shares, keys, logs[ascending][np.searchsorted(strings[ascending], np.concatenate(keys))])

    return (shares.drop("counts").groupBy("part").cogroup(branches.mapInPandas(score, SHARE_SCHEMA).groupBy("part"))
            .applyInPandas(hand_back, ANSWER_SCHEMA))


def _text_scores(order: int, parts: int) -> Callable:
    def answered(keys: np.ndarray, answers: pd.DataFrame, kind: type) -> np.ndarray:
        ascending = np.sort(keys)
        distinct = ascending[np.append(True, ascending[1:] != ascending[:-1])]
        values = np.empty(len(distinct), kind)
        values[np.argsort(_part(distinct, parts), kind="stable")] = np.concatenate(_unpacked(answers["answers"], kind))
        return HashTable(distinct, values).find(keys)[0]

    def run(chunks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row, answers = chunks.iloc[0], answers.sort_values("part")
        data = zlib.decompress(row["data"])
        words, tokens = word_keys(data)
        counts, first = answered(words, answers[answers["of_words"]], np.int64), np.cumsum(tokens) - tokens
        strings, sizes = byte_strings(data, order)
        logs = answered(strings, answers[~answers["of_words"]], np.float32).astype(np.float64)
        return pd.DataFrame({"doc_id": pd.array([None if pd.isna(i) else int(i) for i in row["ids"]], "Int64"),
                             "trained": row["trained"], "n_tokens": tokens,
                             "n_known": np.add.reduceat((counts > 0).astype(np.int64), first),
                             "known_log": np.add.reduceat(np.log10(counts + 0.1), first),
                             "score": np.add.reduceat(logs, np.cumsum(sizes) - sizes)})

    return run


def score_texts(docs: DataFrame, is_training: Column, id_column: str = "doc_id", text: str = "text",
                order: int = ORDER) -> DataFrame:
    """One row per document with the log10 probability of its text under the trie and under word counts.

    Columns: ``doc_id, trained, n_tokens, n_known, train_tokens, base_score, score``. Both models learn
    from the rows where ``is_training`` holds. Tokens are words and one end. ``base_score`` adds up
    log10((c + 0.1) / (N + 0.1 (V + 1))) with the token's training count c, all training tokens N and
    distinct ones V. NULL and empty texts are an end alone; repeated rows each count and give a row.
    Without training rows every byte value is alike.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"),
                       F.coalesce(is_training, F.lit(False)).alias("trained"))
    chunks = stored(rows.mapInPandas(_chunks, CHUNK_SCHEMA), "text-chunks")
    size = chunks.agg(F.sum("size")).first()[0] or 0
    parts = groups_for(spark, size, BYTES_PER_PART // 4) // 4
    words = stored(_shares(chunks, word_keys, parts).groupBy("part")
                   .applyInPandas(_word_totals, f"{ANSWER_SCHEMA}, distinct long, tokens long"), "word-counts")
    distinct, tokens = (n or 0 for n in words.agg(F.sum("distinct"), F.sum("tokens")).first())
    counted = stored(_shares(chunks, lambda data: byte_strings(data, order), parts), "string-counts")
    strings = _string_logs(counted, order, parts)
    answers = (words.select("chunk", "part", "answers", F.lit(True).alias("of_words"))
               .unionByName(strings.withColumn("of_words", F.lit(False))))
    scored = (chunks.drop("size").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(_text_scores(order, parts), ROW_SCHEMA))
    weight = F.log10(F.lit(tokens + 0.1 * (distinct + 1)))
    return scored.select("doc_id", "trained", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         (F.col("known_log") - F.col("n_tokens") * weight).alias("base_score"), "score")
