"""Exact deduplication against an index of known texts that is addressed by a minimal perfect hash.

The index holds every distinct digest once. It is cut into shards by digest; a shard is one row whose
slots hold the full digest, the locator of the text that stays, and its number of rows. A shard's hash
function maps its n digests onto the slots 0 to n-1 (levels of bit arrays, a slot being the rank of a
set bit). The function sends unknown digests to some slot too, so a lookup compares all 32 bytes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfill.llm.common import WHITE_SPACE, free_name, groups_for, stored

INDEX_SCHEMA = "shard int, level_bits array<int>, bits binary, digests binary, keep_ids binary, sizes binary"
GROUP_SCHEMA = "digest binary, keep_id long, group_size long"
DIGESTS_PER_SHARD = 50_000
NO_ID = np.iinfo(np.int64).max


def text_digest(text: str) -> Column:
    """SHA-256 (hex) of the text with each run of white space replaced by one space; NULL is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " "), 256)


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Bit position of each digest on a level; digests are random, so mixing two words suffices."""
    mixed = words[:, level % 3] + np.uint64(2 * level + 1) * words[:, 3]
    mixed ^= mixed >> np.uint64(31)
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)) % np.uint64(size)


def build_hash(words: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Level sizes and bits of a minimal perfect hash of distinct digests (n x 4 unsigned words).

    On each level a digest that is alone on its bit sets it; the others go on to the next level.
    """
    sizes, levels, left = [], [], words
    while len(left):
        size = 2 * len(left) + 1
        at = _positions(left, len(sizes), size).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        left = left[~alone[at]]
    return sizes, np.concatenate(levels) if levels else np.zeros(0, bool)


def slots_of(words: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """Slot of each digest; -1 where no level has its bit, which proves that it is unknown."""
    rank = np.cumsum(bits) - 1
    slots, open_rows, start = np.full(len(words), -1), np.arange(len(words)), 0
    for level, size in enumerate(sizes):
        at = start + _positions(words[open_rows], level, size).astype(np.int64)
        hit = bits[at]
        slots[open_rows[hit]] = rank[at[hit]]
        open_rows, start = open_rows[~hit], start + size
    return slots


def _words(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def _index_shard(key: tuple, known: pd.DataFrame) -> pd.DataFrame:
    words = _words(known["digest"])
    sizes, bits = build_hash(words)
    slots = slots_of(words, sizes, bits)
    table, keep, counts = np.empty_like(words), np.empty(len(words), np.int64), np.empty(len(words), np.int64)
    table[slots] = words
    keep[slots] = known["keep_id"].fillna(NO_ID).astype("int64")
    counts[slots] = known["group_size"]
    return pd.DataFrame([{"shard": key[0], "level_bits": sizes, "bits": np.packbits(bits).tobytes(),
                          "digests": table.tobytes(), "keep_ids": keep.tobytes(), "sizes": counts.tobytes()}])


def _resolve(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """All groups of a shard: those of the index, with the asked rows added, and the nonmembers."""
    if not len(index):
        return asked[["digest", "keep_id", "group_size"]]
    row = index.iloc[0]
    known = np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
    keep, sizes = np.frombuffer(row["keep_ids"], np.int64), np.frombuffer(row["sizes"], np.int64).copy()
    fresh = asked.iloc[:0]
    if len(asked):
        levels, words = list(row["level_bits"]), _words(asked["digest"])
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(levels)).astype(bool)
        slots = slots_of(words, levels, bits)
        member = (slots >= 0) & (known[slots] == words).all(axis=1)
        sizes[slots[member]] += asked["group_size"].to_numpy()[member]
        fresh = asked[~member]
    keep_ids = pd.Series(keep).astype("Int64")
    old = pd.DataFrame({"digest": [d.tobytes() for d in known], "keep_id": keep_ids.mask(keep_ids == NO_ID),
                        "group_size": sizes})
    return pd.concat([old, fresh[["digest", "keep_id", "group_size"]].astype({"keep_id": "Int64"})])


def _sharded(groups: DataFrame, shards: int) -> DataFrame:
    return groups.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int"))


def text_groups(texts: DataFrame) -> DataFrame:
    """Per digest: the smallest id and the number of rows. Combines before it shuffles."""
    return texts.groupBy("digest").agg(F.min("id").alias("keep_id"), F.sum("copies").alias("group_size"))


def build_index(groups: DataFrame, shards: int) -> DataFrame:
    """The index of distinct digests, one row per shard; ``groups`` as from ``text_groups``."""
    return _sharded(groups, shards).groupBy("shard").applyInPandas(_index_shard, INDEX_SCHEMA)


def resolve(groups: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Looks ``groups`` up in the index and returns every group of both, one row per digest.

    Repeats of a known text join its group and keep its locator; unknown texts keep their own.
    """
    return (_sharded(groups, shards).groupBy("shard").cogroup(index.groupBy("shard"))
            .applyInPandas(_resolve, GROUP_SCHEMA))


def find_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id, digest, keep_id, group_size, kept``.

    The half of the table with the smaller ids is taken as the known texts and indexed. The other half
    is looked up: members are repeats of a known text, nonmembers are grouped among themselves.

    NULL texts count as empty. A NULL id never stays while another copy has an id. Of rows repeated
    with the same id and text, one stays. An empty table gives no rows; other columns are not read.
    """
    spark = docs.sparkSession
    texts = stored(docs.select(F.col(id_column).cast("long").alias("id"), F.unhex(text_digest(text)).alias("digest"))
                   .groupBy("id", "digest").agg(F.count(F.lit(1)).alias("copies")), "digests")
    middle, rows = texts.agg(F.percentile_approx("id", 0.5), F.count(F.lit(1))).first()
    shards = groups_for(spark, rows, DIGESTS_PER_SHARD)
    is_known = F.col("id") <= F.lit(middle).cast("long")
    index = stored(build_index(text_groups(texts.where(is_known)), shards), "text-index")
    later = text_groups(texts.where(~F.coalesce(is_known, F.lit(False))))
    return (texts.join(resolve(later, index, shards), "digest")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("id", "digest", "keep_id", "group_size", "copies",
                    (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept")))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    digest, kept_id, kept_digest, repeats = (free_name(docs, n) for n in ("row_digest", "kept_id", "kept_digest", "copies"))
    kept = (find_copies(docs, id_column, text).where("kept")
            .select(F.col("id").alias(kept_id), F.col("digest").alias(kept_digest), F.col("copies").alias(repeats)))
    rows = docs.withColumn(digest, F.unhex(text_digest(text))).join(
        kept, F.col(id_column).cast("long").eqNullSafe(F.col(kept_id)) & (F.col(digest) == F.col(kept_digest)))
    # Only rows that repeat both id and text are left to reduce.
    once = rows.where(F.col(repeats) == 1)
    repeated = rows.where(F.col(repeats) > 1).dropDuplicates([kept_id, kept_digest])
    return once.unionByName(repeated).select(*docs.columns)
