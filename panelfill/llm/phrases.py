"""Mining phrases whose words occur together far more often than apart.

Every phrase of up to four words is a substring of its text, so prefix polynomial hashes give the
fingerprint of each in constant time. Most phrases are rare, and none of them is ever sent as text: chunks of
text exchange short fingerprints with their counts, and each chunk is told which of its own are frequent in
the whole table. Only these are read from the text, compared byte by byte and counted as what they are, so
that phrases which share a fingerprint come apart.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelfill.llm.common import shuffle_partitions, stored
from panelfill.llm.suffix_dedup import HashedText

WORDS = 4
UNKNOWN = "und"
CHUNK_BYTES = 4_000_000
#: Bytes of text for each part of the fingerprints.
BYTES_PER_PART = 20_000_000
#: Ends a piece of text; no UTF-8 text holds this byte.
MARK = b"\xff"
BREAKS = b".,;:!?\n\v\f\r"
READ_AS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + BREAKS, b"abcdefghijklmnopqrstuvwxyz " + MARK * len(BREAKS))
CHUNK_SCHEMA = "chunk long, lang string, words long, size long, data binary"
SHARE_SCHEMA = "chunk long, part int, steps binary, counts binary"
FREQUENT_SCHEMA = "chunk long, part int, steps binary"
READ_SCHEMA = "lang string, part int, lengths binary, text binary, counts binary"
PHRASE_SCHEMA = "lang string, phrase string, words int, n long"


def pieces_of(text: str | None) -> bytes:
    """Words with one space between them, A-Z lowered, and a mark behind each piece."""
    marked = (text or "").encode().translate(READ_AS).replace(MARK, b" \xff ")
    return b" ".join([*marked.split(), MARK])


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers, first the lowest byte of each, then the next ones."""
    return zlib.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(width, -1).T.copy().view(kind).ravel()


def _strings(lengths: np.ndarray, text: np.ndarray | bytes) -> pa.Array:
    """Strings that lie one after the other in ``text``."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(text))


class PhraseText:
    """Marked text with the place and fingerprint of every phrase in it."""

    def __init__(self, data: bytes, lang: str):
        self.codes = np.frombuffer(data, np.uint8)
        self.text, self.salt = HashedText(self.codes), np.uint64(xxhash.xxh64_intdigest(lang))
        gaps = np.flatnonzero(self.codes == 32)
        starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
        mark = self.codes[starts] == MARK[0]
        self.starts, self.ends, self.piece = starts[~mark], ends[~mark], np.cumsum(mark)[~mark]

    def phrases(self, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, lengths and 64-bit fingerprints of all phrases of so many words."""
        last = slice(words - 1, None)
        whole = self.piece[last] == self.piece[:len(self.piece[last])]
        starts = self.starts[:len(whole)][whole]
        lengths = self.ends[last][whole] - starts
        return starts, lengths, (self.text.hashes(starts, lengths) ^ self.salt) * np.uint64(0x9E3779B97F4A7C15)

    def equal(self, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Whether the same bytes start at ``a`` and ``b``, eight at a time."""
        padded = np.append(self.codes, np.zeros(8, np.uint8))
        eight = np.ndarray(len(self.codes), "<u8", padded, strides=(1,))
        same, left, at = np.ones(len(a), bool), np.arange(len(a)), 0
        while len(left):
            spare = (8 * np.maximum(0, at + 8 - lengths[left])).astype(np.uint64)
            differ = (eight[a[left] + at] ^ eight[b[left] + at]) << spare
            same[left[differ != 0]] = False
            at += 8
            left = left[(differ == 0) & (lengths[left] > at)]
        return same

    def strings(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        places = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return _strings(lengths, self.codes[places])


def _range(short: np.ndarray, bits: int, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges a fingerprint of so many bits lies in, told by its first 32 bits."""
    top = min(bits, 32)
    return ((short >> np.uint64(bits - top)) * np.uint64(parts)) >> np.uint64(top)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Gathers texts of ``lang, text`` into chunks of one language each."""
    number, held, waiting = TaskContext.get().partitionId() << 36, 0, defaultdict(list)

    def close() -> Iterator[pd.DataFrame]:
        nonlocal number
        for lang, parts in waiting.items():
            data = b" ".join(parts)
            codes = np.frombuffer(data, np.uint8)
            yield pd.DataFrame([{"chunk": number, "lang": lang, "size": len(data), "data": zlib.compress(data, 1),
                                 "words": int((codes == 32).sum()) + 1 - int((codes == MARK[0]).sum())}])
            number += 1
        waiting.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            waiting[lang].append(pieces_of(text))
            held += len(waiting[lang][-1]) + 1
            if held >= CHUNK_BYTES:
                yield from close()
                held = 0
    yield from close()


def _shares(bits: int, parts: int, enough: int) -> Callable:
    """Sends the short fingerprints of a chunk, in ranges, as steps from one to the next, with their counts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, lang, data in zip(batch["chunk"], batch["lang"], batch["data"]):
                text = PhraseText(zlib.decompress(data), lang)
                short = np.concatenate([text.phrases(n)[2] >> np.uint64(64 - bits) for n in range(1, WORDS + 1)])
                keys, counts = np.unique(short, return_counts=True)
                counts = np.minimum(counts, enough).astype(np.uint32)
                ends = np.searchsorted(_range(keys, bits, parts), np.arange(parts + 1, dtype=np.uint64))
                yield pd.DataFrame([(chunk, p, _packed(np.diff(keys[a:b], prepend=np.uint64(0))), _packed(counts[a:b]))
                                    for p, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if a < b],
                                   columns=["chunk", "part", "steps", "counts"])

    return run


def _frequent(bits: int, parts: int, enough: int) -> Callable:
    """Tells each chunk which fingerprints of a range occur often enough in all chunks together."""

    def run(key: tuple, shares: pd.DataFrame) -> pd.DataFrame:
        top = min(bits, 32)
        first, end = (-(-(part << top) // parts) << (bits - top) for part in (int(key[0]), int(key[0]) + 1))
        total = np.zeros(end - first, np.min_scalar_type(2 * enough))
        for steps, counts in zip(shares["steps"], shares["counts"]):
            keys = np.cumsum(_unpacked(steps, np.uint64)).astype(np.int64) - first
            total[keys] = np.minimum(total[keys] + _unpacked(counts, np.uint32), enough)
        found = []
        for chunk, steps in zip(shares["chunk"], shares["steps"]):
            keys = np.cumsum(_unpacked(steps, np.uint64))
            keys = keys[total[keys.astype(np.int64) - first] >= enough]
            found.append((chunk, key[0], _packed(np.diff(keys, prepend=np.uint64(0)))))
        return pd.DataFrame(found, columns=["chunk", "part", "steps"])

    return run


def _read(bits: int, parts: int) -> Callable:
    """Counts the phrases of a chunk that may be frequent, as text; sends them in order, which compresses them well."""

    def run(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunks.to_pylist()[0]
        text = PhraseText(zlib.decompress(row["data"]), row["lang"])
        told = [np.cumsum(_unpacked(s.as_py(), np.uint64)) for s in answers["steps"]]
        known = np.concatenate(told) if told else np.zeros(0, np.uint64)
        # A table of their last bits lets a few others pass, which the final count drops.
        mask = np.uint64((1 << max(10, (64 * len(known)).bit_length())) - 1)
        listed = np.zeros(int(mask) + 1, bool)
        listed[known & mask] = True
        found = []
        for words in range(1, WORDS + 1):
            starts, lengths, prints = text.phrases(words)
            wanted = listed[(prints >> np.uint64(64 - bits)) & mask]
            starts, lengths, prints = starts[wanted], lengths[wanted], prints[wanted]
            _, first, at, counts = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
            alike = (lengths == lengths[first[at]]) & text.equal(starts, starts[first[at]], np.minimum(lengths, lengths[first[at]]))
            odd = np.flatnonzero(~alike)  # another phrase with the same fingerprint: counted one by one
            np.subtract.at(counts, at[odd], 1)
            chosen = np.append(first, odd)
            found.append((starts[chosen], lengths[chosen], _range(prints[chosen] >> np.uint64(64 - bits), bits, parts), np.append(counts, np.ones(len(odd), np.int64))))
        starts, lengths, part, counts = map(np.concatenate, zip(*found))
        order = pc.sort_indices(text.strings(starts, lengths)).to_numpy()
        order = order[np.argsort(part[order], kind="stable")]
        ends = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
        sent = []
        for number, chosen in ((p, order[a:b]) for p, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if a < b):
            letters = text.strings(starts[chosen], lengths[chosen]).buffers()[2]
            sent.append((row["lang"], number, _packed(lengths[chosen]), zlib.compress(letters, 1), _packed(counts[chosen])))
        columns = zip(*sent) if sent else [[]] * 5
        kinds = (pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "part", "lengths", "text", "counts"])

    return run


def _counted(enough: int) -> Callable:
    """Adds up the counts of each phrase over all chunks."""

    def run(key: tuple, sent: pa.Table) -> pa.Table:
        tables = [pa.table([_strings(_unpacked(r["lengths"], np.int64), zlib.decompress(r["text"])), _unpacked(r["counts"], np.int64)], ["phrase", "n"])
                  for r in sent.select(["lengths", "text", "counts"]).to_pylist()]
        total = pa.concat_tables(tables).group_by("phrase").aggregate([("n", "sum")])
        total = total.filter(pc.greater_equal(total["n_sum"], enough))
        words = pc.add(pc.count_substring(total["phrase"], " "), 1)
        return pa.table([pa.repeat(key[0], len(total)), total["phrase"], words.cast(pa.int32()), total["n_sum"]], ["lang", "phrase", "words", "n"])

    return run


def frequent_phrases(chunks: DataFrame, enough: int) -> DataFrame:
    """All phrases of one to four words that occur ``enough`` times in their language, with exact counts."""
    spark = chunks.sparkSession
    size = chunks.agg(F.sum("size")).first()[0] or 0
    # About two values for each byte of text, so that few phrases share one.
    bits = min(60, max(16, math.ceil(math.log2(size + 1)) + 1))
    parts = max(shuffle_partitions(spark), math.ceil(size / BYTES_PER_PART))
    answers = (chunks.mapInPandas(_shares(bits, parts, enough), SHARE_SCHEMA)
               .groupBy("part").applyInPandas(_frequent(bits, parts, enough), FREQUENT_SCHEMA))
    return (chunks.select("chunk", "lang", "data").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_read(bits, parts), READ_SCHEMA)
            .groupBy("lang", "part").applyInArrow(_counted(enough), PHRASE_SCHEMA))


def _part(first: str, length: str) -> F.Column:
    return F.expr(f"array_join(slice(split(phrase, ' '), {first}, {length}), ' ')")


def collocations(docs: DataFrame, enough: int = 30, inside_percent: int = 80, most: int = 2_000, text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """The ``most`` best phrases of two to four words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has to occur ``enough`` times. It is cut in two where its parts go together least:
    ``score`` is ``floor(2000000 a / (l + r))`` with its own count ``a`` and those of its parts. ``n`` counts the
    words of the language. A phrase is left out if a longer one holds it that occurs at least
    ``inside_percent`` as often. Ties go to the more frequent phrase, then to the first in byte order.

    Texts end at ``.,;:!?`` and line ends; words lie between spaces and tabs, A-Z lowered. A NULL language is
    ``und``, a NULL text is empty. Repeated rows all count. An empty table gives no phrases.
    """
    chunks = stored(docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
                    .mapInPandas(_chunks, CHUNK_SCHEMA), "phrase-chunks")
    counted = stored(frequent_phrases(chunks, enough), "frequent-phrases")
    longer = (counted.where("words > 2").withColumn("held", F.explode(F.expr(
        "flatten(transform(sequence(2, words - 1), w -> transform(sequence(1, words - w + 1), i -> struct(i, w))))")))
        .groupBy("lang", _part("held.i", "held.w").alias("phrase")).agg(F.max("n").alias("held_n")))
    cuts = (counted.where("words > 1").join(longer, ["lang", "phrase"], "left")
            .where(F.col("held_n").isNull() | (100 * F.col("held_n") < inside_percent * F.col("n")))
            .withColumn("cut", F.explode(F.expr("sequence(1, words - 1)")))
            .select("lang", "phrase", F.col("n").alias("a"), "cut", _part("1", "cut").alias("left"), _part("cut + 1", "words - cut").alias("right")))
    left, right = (counted.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)) for side, n in (("left", "l"), ("right", "r")))
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
              .withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)"))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("worst")).select("lang", "phrase", "worst.*"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    sizes = chunks.groupBy("lang").agg(F.sum("words").alias("n"))
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).join(sizes, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
