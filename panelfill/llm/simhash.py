"""SimHash fingerprints and the exact search for near ones in a hierarchical index in Gray order.

Fingerprints within ``bits`` differing bits agree on at least one of ``bits + 1`` blocks, so each is
filed under the value of every block and only those filed together are compared. There they are sorted
by Gray rank, which puts those with few differences side by side, and runs of neighbours are joined into
nodes, level by level. A node keeps the bits that all its fingerprints share. Two nodes that differ in
too many shared bits are dropped with all they hold; two whose other bits can't take them over the limit
are linked as a whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfill.llm.common import groups_for, stored
from panelfill.llm.components import components

FAN_OUT = 8
#: Node pairs that are opened at once; bounds the memory of a search.
PAIRS_AT_ONCE = 20_000
FILED_PER_GROUP = 200_000
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit fingerprint: a bit is 1 if over half of the shingles' hashes have it; 0 without words.

    A-Z are lowered, words are cut at white space, and repeated shingles count each time.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-shingle_words] + 1]).tolist()
    hashed, seed = xxhash.xxh64_intdigest, 42
    hashes = np.array([hashed(joined[a:b], seed) for a, b in zip(starts, ends[shingle_words - 1:].tolist())], "<u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: str, shingle_words: int = 4) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def udf(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return udf(F.col(text))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the Gray code sequence, in which neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Index over fingerprints filed under ``keys``; ``link`` joins all within ``bits`` under one key."""

    def __init__(self, keys: np.ndarray, prints: np.ndarray):
        order = np.lexsort((gray_rank(prints), keys))
        self.prints, keys = prints[order], keys[order]
        self.parent = np.arange(len(order))
        firsts = np.arange(len(order) + 1)
        self.levels = []  # for each level: first fingerprint of each node, shared values, shared bits, first child
        child_keys, children = keys, firsts
        while True:
            low, high = (f.reduceat(self.prints, firsts[:-1]) for f in (np.bitwise_and, np.bitwise_or))
            self.levels.append((firsts, low, ~(low ^ high), children))
            if (child_keys[1:] != child_keys[:-1]).all():
                break
            new_key = np.concatenate([[True], child_keys[1:] != child_keys[:-1]])
            run = np.arange(len(child_keys)) - np.maximum.accumulate(np.where(new_key, np.arange(len(child_keys)), 0))
            heads = np.flatnonzero(run % FAN_OUT == 0)
            children = np.append(heads, len(child_keys))
            firsts, child_keys = firsts[children], child_keys[heads]

    def _union(self, a: np.ndarray, b: np.ndarray) -> None:
        parent = self.parent
        while len(a):
            a, b = parent[a], parent[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent[parent] != parent).any():
                parent[:] = parent[parent]

    def _settled(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Node pairs whose fingerprints are all linked to each other already."""
        firsts = self.levels[level][0][:-1]
        least, most = np.minimum.reduceat(self.parent, firsts), np.maximum.reduceat(self.parent, firsts)
        return (least[a] == most[a]) & (least[b] == most[b]) & (least[a] == least[b])

    def link(self, bits: int) -> np.ndarray:
        """For each fingerprint in index order, the position of the one that stands for its group."""
        top = len(self.levels) - 1
        roots = np.arange(len(self.levels[top][0]) - 1)
        waiting = [(top, roots, roots)]
        while waiting:
            level, a, b = waiting.pop()
            if len(a) > PAIRS_AT_ONCE:
                waiting.append((level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:]))
                a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
            firsts, values, shared, children = self.levels[level]
            if level:
                open_pairs = ~self._settled(level, a, b)
                a, b = a[open_pairs], b[open_pairs]
            both = shared[a] & shared[b]
            least = np.bitwise_count((values[a] ^ values[b]) & both)
            near = least <= bits
            whole = near & (least + np.bitwise_count(~both) <= bits)
            self._link_whole(firsts, a[whole], b[whole])
            a, b = a[near & ~whole], b[near & ~whole]
            if level and len(a):
                of_a, of_b = children[a + 1] - children[a], children[b + 1] - children[b]
                pair = np.repeat(np.arange(len(a)), of_a * of_b)
                nth = np.arange(len(pair)) - np.repeat(np.cumsum(of_a * of_b) - of_a * of_b, of_a * of_b)
                x, y = children[a][pair] + nth // of_b[pair], children[b][pair] + nth % of_b[pair]
                ahead = x <= y
                x, y = x[ahead], y[ahead]
                alike = x == y
                # What is popped first links near neighbours, which settles many of the other pairs.
                waiting += [(level - 1, x[~alike], y[~alike]), (level - 1, x[alike], y[alike])]
        return self.parent

    def _link_whole(self, firsts: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
        self._union(firsts[a], firsts[b])
        nodes = np.unique(np.concatenate([a, b]))
        sizes = firsts[nodes + 1] - firsts[nodes]
        head = np.repeat(firsts[nodes], sizes)
        self._union(head, head + np.arange(len(head)) - np.repeat(np.cumsum(sizes) - sizes, sizes))


def near_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``bits`` differing bits.

    Values that are near each other are joined through one of them, not pair by pair.
    """
    width = 64 // (bits + 1)
    blocks = F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fingerprint", i * width)
                                .bitwiseAND(F.lit((1 << width) - 1 if i < bits else -1)).alias("value"))
                       for i in range(bits + 1)])

    def search(filed: pd.DataFrame) -> pd.DataFrame:
        keys = filed["block_hash"].to_numpy()
        index = GrayIndex(keys, filed["fingerprint"].to_numpy().view(np.uint64))
        head = index.link(bits)
        linked = np.flatnonzero(head != np.arange(len(head)))
        own = index.prints.view(np.int64)
        return pd.DataFrame({"a": own[linked], "b": own[head[linked]]})

    groups = groups_for(prints.sparkSession, prints.count() * (bits + 1), FILED_PER_GROUP)
    return (prints.select("fingerprint", F.explode(blocks).alias("filed"))
            .select("fingerprint", F.xxhash64("filed.block", "filed.value").alias("block_hash"))
            .groupBy(F.pmod("block_hash", F.lit(groups))).applyInPandas(search, "a long, b long"))


def near_groups(docs: DataFrame, shingle_words: int = 4, bits: int = 4, id_column: str = "doc_id",
                text: str = "text") -> DataFrame:
    """One row per document: ``id, fingerprint, component_id``.

    Documents whose fingerprints differ in at most ``bits`` bits are linked, and ``component_id`` is the
    smallest id that can be reached over links. NULL, empty and blank texts have fingerprint 0 and are
    linked like others. NULL ids are grouped but never name a group unless it has no other id. Repeated
    rows each give a row; an empty table gives none.
    """
    rows = stored(docs.select(F.col(id_column).cast("long").alias("id"), fingerprint(text, shingle_words).alias("fingerprint")),
                  "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = components(near_links(prints, bits))
    placed = (prints.join(roots, prints["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    names = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    return (rows.join(placed.join(names, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("id", "fingerprint", "component_id"))
