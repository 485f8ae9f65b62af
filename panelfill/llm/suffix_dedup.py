"""Removing long strings that occur before, by sorting suffixes that are compared by hashes.

A text's suffixes are sorted by merging; two suffixes are compared by finding their common extension by
binary search over prefix polynomial hashes, which takes as many steps as the length has binary digits.
Equal strings of the searched length then lie side by side and are verified byte by byte.

Most suffixes start no repeated string, and sorting them would be wasted. Each string of ``length`` bytes
is therefore filed under the hash of one of its substrings of ``CORE`` bytes, the one with the smallest
hash. Equal strings have equal cores, so only strings whose core occurs twice are sent on to be sorted.
Neighbouring strings share a core; such a run travels as one record with its text. The runs of a very
frequent core are taken apart, and their strings are dealt out by their own hashes: equal strings still meet.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfill.llm.common import groups_for, stored

CORE = 48
#: Neighbouring rows that are worked on together: two to this power.
CHUNK_BITS = 9
BYTES_PER_GROUP = 16_000_000
#: Runs with the same core from which on they are taken apart.
FREQUENT = 5_000
KEYS_SCHEMA = "chunk long, part int, cores binary, copies binary"
RUNS_SCHEMA = "part int, runs binary, text binary"
CUT_SCHEMA = "chunk long, starts binary, ends binary"
KEPT_SCHEMA = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
#: core and whole: hashes of the core and of the run's text; id, chunk, at: where it is; strings: how many.
RUN = np.dtype([("core", "u8"), ("whole", "u8"), ("id", "i8"), ("chunk", "i8"), ("at", "i8"), ("strings", "i4")])
NO_ID = np.iinfo(np.int64).max
BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < size:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            _powers[i] = np.full(size + size // 2, base, np.uint64)
            _powers[i][0] = 1
            np.multiply.accumulate(_powers[i], out=_powers[i])
    return _powers


#: A random number for each byte value, so that short strings differ in all bits of their hashes.
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


class HashedText:
    """Bytes with prefix hashes, from which the hash of any substring follows in constant time."""

    def __init__(self, data: np.ndarray):
        self.data = data
        power, self.inverse = _powers_to(len(data) + 1)
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * power[:len(data)], out=self.prefix[1:])

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self.prefix[starts + lengths] - self.prefix[starts]) * self.inverse[starts]

    def common_extension(self, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
        """Length of the longest common prefix of the suffixes at ``a`` and ``b``, up to ``limit``."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), limit)
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self.hashes(a, middle) == self.hashes(b, middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low

    def after(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """1, 0 or -1: whether the suffix at ``a`` sorts after, with or before that at ``b``."""
        result = np.zeros(len(a), np.int8)
        differ = np.flatnonzero(self.hashes(a, length) != self.hashes(b, length))
        a, b = a[differ], b[differ]
        common = self.common_extension(a, b, length - 1)
        result[differ] = np.where(self.data[a + common] > self.data[b + common], 1, -1)
        return result


def sort_suffixes(text: HashedText, suffixes: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Order of the suffixes by group, then by their first ``length`` bytes.

    Groups and the first eight bytes are sorted as numbers. Suffixes that are alike in both are merged
    in runs of 1, 2, 4 and so on: each finds its rank in the other run by binary search.
    """
    head = np.zeros(len(suffixes), np.uint64)
    for i in range(8):
        head = head << np.uint64(8) | text.data[suffixes + i]
    order = np.lexsort((head, groups))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (groups[order][1:] != groups[order][:-1]) | (head[order][1:] != head[order][:-1])
    first = np.flatnonzero(fresh)
    size = np.diff(np.append(first, len(order)))
    run = 1
    while (wide := size > run).any():
        starts, sizes = np.repeat(first[wide], size[wide]), np.repeat(size[wide], size[wide])
        place = np.arange(len(starts)) - np.repeat(np.cumsum(size[wide]) - size[wide], size[wide])
        own = suffixes[order[starts + place]]
        other = (place // run ^ 1) * run
        low, high = np.minimum(other, sizes), np.minimum(other + run, sizes)
        left = place // run % 2 == 0
        base = low.copy()
        open_rows = np.flatnonzero(low < high)
        while len(open_rows):
            middle = (low[open_rows] + high[open_rows]) // 2
            sign = text.after(own[open_rows], suffixes[order[starts[open_rows] + middle]], length)
            beyond = (sign > 0) | (~left[open_rows] & (sign == 0))  # equal ones keep their order
            low[open_rows[beyond]] = middle[beyond] + 1
            high[open_rows[~beyond]] = middle[~beyond]
            open_rows = open_rows[low[open_rows] < high[open_rows]]
        target = starts + place // (2 * run) * 2 * run + place % run + (low - base)
        moved = order[starts + place]
        order[target] = moved
        run *= 2
    return order


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    low, reach, size = values, 1, len(values) - width + 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    return np.minimum(low[:size], low[width - reach:width - reach + size])


class Chunk:
    """The texts of neighbouring rows end to end, and the runs of strings that share a core."""

    def __init__(self, rows: pd.DataFrame, length: int):
        self.rows, self.length = rows, length
        texts = [t.encode() for t in rows["text"]]
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(texts), np.uint8)

    def runs(self) -> tuple[HashedText, np.ndarray, np.ndarray, np.ndarray]:
        """The hashed text, and each run's first string, number of strings and core hash."""
        text, none = HashedText(self.data), np.zeros(0, np.int64)
        if len(self.data) < self.length:
            return text, none, none, none.astype(np.uint64)
        cores = (text.prefix[CORE:] - text.prefix[:-CORE]) * text.inverse[:len(self.data) - CORE + 1]
        cores ^= cores >> np.uint64(29)
        cores *= np.uint64(0xBF58476D1CE4E5B9)
        cores ^= cores >> np.uint64(32)
        # Equal hashes are told apart by place, so that the leftmost counts in every copy of a string.
        places = np.uint64((1 << len(self.data).bit_length()) - 1)
        least = _sliding_min((cores & ~places) | np.arange(len(cores), dtype=np.uint64), self.length - CORE + 1)
        inside = np.zeros(len(least) + 1, np.int64)
        long = self.sizes >= self.length
        np.add.at(inside, self.firsts[long], 1)
        np.add.at(inside, (self.firsts + self.sizes - self.length + 1)[long], -1)
        inside = np.cumsum(inside)[:-1] > 0
        new = np.ones(len(least), bool)
        new[1:] = (least[1:] != least[:-1]) | (inside[1:] & ~inside[:-1]) | (~inside[1:] & inside[:-1])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(least)))
        first, count = first[inside[first]], count[inside[first]]
        return text, first, count, cores[(least[first] & places).astype(np.int64)]


def _chunks(batches: Iterator[pd.DataFrame], length: int) -> Iterator[tuple[int, Chunk]]:
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch])
        last = held["chunk"].iloc[-1] if len(held) else None
        whole = held[held["chunk"] != last]
        for chunk, rows in whole.groupby("chunk"):
            yield int(chunk), Chunk(rows.sort_values("row"), length)
        held = held[held["chunk"] == last]
    if held is not None and len(held):
        yield int(held["chunk"].iloc[0]), Chunk(held.sort_values("row"), length)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(32)


def _by_part(values: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    part = (values % np.uint64(parts)).astype(np.int64)
    order, ends = np.argsort(part, kind="stable"), np.cumsum(np.bincount(part, minlength=parts))
    yield from ((p, order[a:b]) for p, (a, b) in enumerate(zip(np.append(0, ends[:-1]), ends)) if a < b)


def _list_cores(length: int, parts: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, chunk in _chunks(batches, length):
            cores, copies = np.unique(chunk.runs()[3], return_counts=True)
            yield pd.DataFrame([(number, p, cores[own].tobytes(), np.minimum(copies[own], 255).astype(np.uint8).tobytes())
                                for p, own in _by_part(cores, parts)], columns=["chunk", "part", "cores", "copies"])

    return run


def _repeated_cores(frequent: int):
    """For each chunk, those of its cores that occur twice in the table, and which of them are frequent."""

    def run(listed: pd.DataFrame) -> pd.DataFrame:
        cores = np.frombuffer(b"".join(listed["cores"]), np.uint64)
        distinct, at = np.unique(cores, return_inverse=True)
        copies = np.bincount(at, np.frombuffer(b"".join(listed["copies"]), np.uint8), minlength=len(distinct))[at]
        twice, often = copies > 1, copies >= frequent
        ends = np.cumsum([len(c) // 8 for c in listed["cores"]])
        return pd.DataFrame([(c, cores[a:b][twice[a:b]].tobytes(), cores[a:b][often[a:b]].tobytes())
                             for c, a, b in zip(listed["chunk"], np.append(0, ends[:-1]), ends) if twice[a:b].any()],
                            columns=["chunk", "cores", "frequent"])

    return run


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start .. start+size-1`` of all items, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def _equal_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the bytes from each ``a`` on are those from ``b`` on, compared some megabytes at a time."""
    equal, block = np.ones(len(sizes), bool), np.cumsum(sizes) // 4_000_000
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
    for start, end in itertools.pairwise(cuts if len(sizes) else []):
        own = sizes[start:end]
        differ = data[_ragged(a[start:end], own)] != data[_ragged(b[start:end], own)]
        equal[start:end] = ~np.logical_or.reduceat(differ, np.cumsum(own) - own)
    return equal


def _false_followers(runs: np.ndarray, lead: np.ndarray, data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Of sorted runs, those that have the hashes of their group's first run but other bytes."""
    other = np.flatnonzero(~lead)
    first = np.maximum.accumulate(np.where(lead, np.arange(len(runs)), 0))[other]
    strings = runs["strings"].astype(np.int64)
    alike = strings[other] == strings[first]
    alike[alike] = _equal_bytes(data, at[other[alike]], at[first[alike]], strings[other[alike]] + length - 1)
    return other[~alike]


def _whole_hashes(text: HashedText, first: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    return text.hashes(first, count + length - 1) + count.astype(np.uint64) * np.uint64(BASE)


def _candidates(length: int, parts: int):
    """The runs whose core is repeated, with their text.

    Of runs with the same bytes in a chunk, only the first is sent on. The later ones are cut in any case: they
    go without text to a part chosen by their chunk, so that no frequent string fills one part.
    """

    def run(key: tuple, rows: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        if not len(repeated) or not len(rows):
            return pd.DataFrame(columns=["part", "runs", "text"])
        chunk = Chunk(rows.sort_values("row"), length)
        text, first, count, cores = chunk.runs()
        asked = np.isin(cores, np.frombuffer(b"".join(repeated["cores"]), np.uint64))
        first, count, cores = first[asked], count[asked], cores[asked]
        often = np.isin(cores, np.frombuffer(b"".join(repeated["frequent"]), np.uint64))
        single = _ragged(first[often], count[often])
        apart = np.repeat(cores[often], count[often]) ^ _mixed(text.hashes(single, length))
        first, cores = np.append(first[~often], single), np.append(cores[~often], apart)
        count = np.append(count[~often], np.ones(len(single), np.int64))
        runs = np.zeros(len(first), RUN)
        runs["core"], runs["at"], runs["strings"], runs["chunk"] = cores, first, count, key[0]
        runs["whole"] = _whole_hashes(text, first, count, length)
        # Strings taken apart are merged within the chunk only; those of different chunks are compared byte by byte.
        runs["whole"][len(first) - len(single):] += np.uint64(int(key[0]) * BASE % (1 << 64))
        ids = chunk.rows["id"].astype("Int64").fillna(NO_ID).to_numpy(np.int64)
        runs["id"] = ids[np.searchsorted(chunk.firsts, first, side="right") - 1]
        while True:
            runs = runs[np.lexsort((runs["at"], runs["id"], runs["whole"], runs["core"]))]
            leads = _leads(runs)
            false = _false_followers(runs, leads, chunk.data, runs["at"], length)
            if not len(false):
                break
            runs["whole"][false] += (runs["at"][false] + 1).astype(np.uint64) * np.uint64(BASE)
        later, runs = runs[~leads], runs[leads]
        result = [(parts + key[0] % parts, later.tobytes(), None)] if len(later) else []
        for part, own in _by_part(runs["core"], parts):
            at = _ragged(runs["at"][own], runs["strings"][own] + length - 1)
            result.append((part, runs[own].tobytes(), chunk.data[at].tobytes()))
        return pd.DataFrame(result, columns=["part", "runs", "text"])

    return run


def _leads(runs: np.ndarray) -> np.ndarray:
    """Of sorted runs, the first of each group with the same text."""
    lead = np.ones(len(runs), bool)
    lead[1:] = (runs["core"][1:] != runs["core"][:-1]) | (runs["whole"][1:] != runs["whole"][:-1])
    return lead


def _find_repeats(length: int):
    """Which strings occur earlier: runs with the bytes of an earlier run as a whole, others string by string."""

    def run(sent: pd.DataFrame) -> pd.DataFrame:
        later = sent["text"].isna()
        cut, runs = (np.frombuffer(b"".join(sent["runs"][own]), RUN) for own in (later, ~later))
        sizes = runs["strings"].astype(np.int64) + length - 1
        texts, offsets = np.frombuffer(b"".join(sent["text"][~later]), np.uint8), np.cumsum(sizes) - sizes
        order = np.lexsort((runs["at"], runs["chunk"], runs["id"], runs["whole"], runs["core"]))
        runs, offsets = runs[order], offsets[order]
        lead = _leads(runs)
        lead[_false_followers(runs, lead, texts, offsets, length)] = True
        cuts = [(r["chunk"], r["at"], r["strings"].astype(np.int64)) for r in (cut, runs[~lead])]
        runs, offsets = runs[lead], offsets[lead]
        alike = np.zeros(len(runs) + 1, bool)
        alike[1:-1] = runs["core"][1:] == runs["core"][:-1]
        several = alike[1:] | alike[:-1]
        runs, offsets = runs[several], offsets[several]
        if len(runs):
            counts = runs["strings"].astype(np.int64)
            owner = np.repeat(np.arange(len(runs)), counts)
            data = texts[_ragged(offsets, counts + length - 1)]
            begins = np.cumsum(counts + length - 1) - (counts + length - 1)
            text, suffixes = HashedText(data), _ragged(begins, counts)
            at = runs["at"][owner] + suffixes - begins[owner]
            # Equal suffixes keep this order, so that the earliest place comes first.
            early = np.lexsort((at, runs["chunk"][owner], runs["id"][owner]))
            suffixes, owner, at = suffixes[early], owner[early], at[early]
            order = sort_suffixes(text, suffixes, runs["core"][owner], length)
            suffixes, owner, at = suffixes[order], owner[order], at[order]
            again = np.flatnonzero(text.hashes(suffixes[1:], length) == text.hashes(suffixes[:-1], length)) + 1
            for start in range(0, len(again), 100_000):
                own = again[start:start + 100_000]
                bytes_of = [data[suffixes[x][:, None] + np.arange(length)] for x in (own, own - 1)]
                own = own[(bytes_of[0] == bytes_of[1]).all(axis=1)]
                cuts.append((runs["chunk"][owner[own]], at[own], np.ones(len(own), np.int64)))
        chunks, starts, strings = map(np.concatenate, zip(*cuts))
        order = np.lexsort((starts, chunks))
        chunks, starts, ends = chunks[order], starts[order], (starts + strings + length - 1)[order]
        joined = np.zeros(len(chunks), bool)  # strings that start one byte after the one before
        joined[1:] = (chunks[1:] == chunks[:-1]) & (starts[1:] == starts[:-1] + 1)
        heads = np.flatnonzero(~joined)
        chunks, starts = chunks[heads], starts[heads]
        ends = np.maximum.reduceat(ends, heads) if len(heads) else ends
        named, first = np.unique(chunks, return_index=True)
        bounds = np.append(first, len(chunks))
        return pd.DataFrame([(c, starts[a:b].tobytes(), ends[a:b].tobytes()) for c, a, b in zip(named, bounds[:-1], bounds[1:])],
                            columns=["chunk", "starts", "ends"])

    return run


def _cut(length: int):
    def run(rows: pd.DataFrame, cuts: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame(columns=["id", "n_bytes", "n_removed", "n_spans", "kept"])
        chunk = Chunk(rows.sort_values("row"), length)
        depth = np.zeros(len(chunk.data) + 1, np.int64)
        if len(cuts):
            for column, step in (("starts", 1), ("ends", -1)):
                np.add.at(depth, np.frombuffer(b"".join(cuts[column]), np.int64), step)
        gone = np.cumsum(depth)[:-1] > 0
        result = []
        for row_id, start, size in zip(chunk.rows["id"].astype("Int64"), chunk.firsts, chunk.sizes):
            cut = gone[start:start + size]
            spans = int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum())
            result.append((row_id, size, int(cut.sum()), spans, chunk.data[start:start + size][~cut].tobytes()))
        return pd.DataFrame(result, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"id": "Int64"})

    return run


def remove_repeats(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text: str = "text",
                   frequent: int = FREQUENT) -> DataFrame:
    """Each document without the bytes of any ``length``-byte string that starts earlier in the table.

    Returns ``id, n_bytes, n_removed, n_spans, kept`` (the bytes that stay). Earlier is a smaller id, or an
    earlier start in the same document; overlaps count; strings never cross documents. NULL texts are
    empty. Rows without an id come last; rows that repeat an id are taken in table order. An empty table
    gives no rows. ``length`` is at least 64. ``docs`` must give the same rows in the same order whenever it
    is read, as a table does; store a computed one first.
    """
    if length < CORE + 16:
        raise ValueError(f"length must be at least {CORE + 16}")
    spark = docs.sparkSession
    rows = (docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                        F.monotonically_increasing_id().alias("row"))
            .withColumn("chunk", F.shiftright("row", CHUNK_BITS)))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = groups_for(spark, size, BYTES_PER_GROUP)
    repeated = stored(rows.mapInPandas(_list_cores(length, parts), KEYS_SCHEMA).groupBy("part")
                      .applyInPandas(_repeated_cores(frequent), "chunk long, cores binary, frequent binary"), "repeated-cores")
    cuts = (rows.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInPandas(_candidates(length, parts), RUNS_SCHEMA)
            .groupBy("part").applyInPandas(_find_repeats(length), CUT_SCHEMA))
    return rows.groupBy("chunk").cogroup(cuts.groupBy("chunk")).applyInPandas(_cut(length), KEPT_SCHEMA)
