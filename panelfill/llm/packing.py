"""Packing documents into full training sequences, each filled with lexically related documents.

Documents are tokenised once. A shard of them gets an inverted index with BM25 weights, whose document
frequencies and mean length come from the whole table. A seed document opens a sequence, and its best
unused neighbours fill it. The last one is cut where the sequence is full; what is left of it is the next
seed. Only the end of a shard doesn't fill a sequence: it is cut into lengths that are powers of two.
"""

from __future__ import annotations

import itertools
import json
import os
import unicodedata
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfill.llm.common import stored

SEQUENCE_TOKENS = 4_096
SHARD_TOKENS = 2_000_000
#: Share of a shard's documents from which on a term is common.
COMMON = 0.03
K1, B = 1.2, 0.75
#: Bytes of text that are tokenised together, but for a longer single text.
BATCH_BYTES = 16_000_000
PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
                "ids array<int>")


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all ranges, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    kind = np.int32 if max(total, starts.max(initial=0) + lengths.max(initial=0)) < 1 << 31 else np.int64
    places = np.repeat((starts - ends + lengths).astype(kind), lengths)
    places += np.arange(total, dtype=kind)
    return places


def _joined(parts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all parts in one array, and each part's number of ids."""
    return np.array([i for part in parts for i in part], np.uint32), np.array([len(part) for part in parts], np.int64)


class WordTokenizer:
    """Token ids of texts from a byte-pair tokenizer that ignores case and never joins text across white space.

    It takes runs of letters, single digits and runs of other signs as pieces. A batch's distinct words and pieces
    are found first, and byte pairs are merged in all pieces of one length together. Words with an apostrophe, a
    special token's first sign, or characters that need normalising go through the tokenizer library, as do very
    long pieces.
    """

    LETTER, NUMBER, SIGN, HARD = range(4)
    LONG_PIECE = 48

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        vocabulary, suffix = parsed["model"]["vocab"], parsed["model"]["end_of_word_suffix"]
        # Vocabularies of bytes write a visible byte as the character of that number, the others as U+0100 onwards.
        visible = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
        signs = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
        self.inner = np.array([vocabulary[signs[b]] for b in range(256)])
        self.final = np.array([vocabulary[signs[b] + suffix] for b in range(256)])
        merges = parsed["model"]["merges"]
        pairs = np.array([vocabulary[left] << 32 | vocabulary[right] for left, right in merges])
        self.order = np.argsort(pairs)
        self.pairs, self.merged = pairs[self.order], np.array([vocabulary[left + right] for left, right in merges])
        # Ranks of two bytes, within a piece and at its end.
        self.inner_ranks, self.final_ranks = (self._rank(self.inner[:, None], right) for right in (self.inner, self.final))

        special = {"'", *(token["content"][0] for token in parsed["added_tokens"])}
        self.kind, self.lower = np.full(1 << 16, self.HARD, np.uint8), np.arange(1 << 16, dtype=np.uint32)
        for code in range(1 << 16):
            lower = chr(code).lower()
            group = unicodedata.category(lower[0])
            if (len(lower) > 1 or ord(lower) >> 16 or group[0] == "M" or group in ("Cn", "Cs") or lower in special or lower.isspace()
                    or 0x1100 <= code < 0x1200 or not unicodedata.is_normalized("NFC", chr(code))):
                continue
            self.kind[code] = {"L": self.LETTER, "N": self.NUMBER}.get(group[0], self.SIGN)
            self.lower[code] = ord(lower)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the order of merges; their number if it is never merged."""
        wanted = left << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[found] == wanted, self.order[found], len(self.pairs))

    def _merge(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of pieces of equally many bytes, a row each, as (rows, their ids) by number of ids."""
        rows, ids = np.arange(len(data)), self.inner[data]
        ids[:, -1] = self.final[data[:, -1]]
        ranks = self.inner_ranks[data[:, :-1], data[:, 1:]]
        ranks[:, -1:] = self.final_ranks[data[:, -2:-1], data[:, -1:]]
        while ids.shape[1] > 1 and len(rows):
            at = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(rows)), at]
            more = rank < len(self.pairs)
            yield rows[~more], ids[~more]
            rows, ids, ranks, at, rank = rows[more], ids[more], ranks[more], at[more], rank[more]
            line, width = np.arange(len(rows)), ids.shape[1] - 1
            ids[line, at] = self.merged[rank]
            ids = ids[np.arange(width + 1) != at[:, None] + 1].reshape(len(rows), width)
            ranks = ranks[np.arange(width) != at[:, None]].reshape(len(rows), width - 1)
            for place, inside in ((at - 1, at > 0), (at, at < width - 1)):
                row, place = line[inside], place[inside]
                ranks[row, place] = self._rank(ids[row, place], ids[row, place + 1])
        yield rows, ids

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.frombuffer(pieces.buffers()[1], np.int32)[:len(pieces) + 1].astype(np.int64)
        data, sizes = np.frombuffer(pieces.buffers()[2] or b"", np.uint8), np.diff(offsets)
        made = []
        for size in np.unique(sizes[sizes <= self.LONG_PIECE]):
            rows = np.flatnonzero(sizes == size)
            made += [(rows[part], ids) for part, ids in self._merge(data[offsets[rows][:, None] + np.arange(size)])]
        for row in np.flatnonzero(sizes > self.LONG_PIECE):
            made.append((np.array([row]), np.array([self.tokenizer.encode(pieces[row].as_py(), add_special_tokens=False).ids])))
        counts = np.zeros(len(pieces), np.int64)
        for rows, ids in made:
            counts[rows] = ids.shape[1]
        starts, flat = np.cumsum(counts) - counts, np.zeros(counts.sum(), np.uint32)
        for rows, ids in made:
            flat[starts[rows][:, None] + np.arange(ids.shape[1])] = ids
        return flat, counts

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words in one array, and each word's number of ids."""
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        text = bytes(words.buffers()[2] or b"")[:pc.sum(pc.binary_length(words)).as_py() or 0]
        codes = np.frombuffer(text.decode().encode("utf-32-le"), "<u4")
        codes = np.minimum(codes, 0xFFFF)  # U+FFFF stands for all characters beyond the tables
        word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        hard = np.bincount(word[self.kind[codes] == self.HARD], minlength=len(words)) > 0
        easy = ~hard[word]
        codes, word = self.lower[codes[easy]], word[easy]
        kind = self.kind[codes]
        first = np.ones(len(codes), bool)
        first[1:] = (word[1:] != word[:-1]) | (kind[1:] != kind[:-1]) | (kind[1:] == self.NUMBER)
        first = np.flatnonzero(first)
        ends = np.concatenate([[0], np.cumsum(1 + (codes >= 0x80) + (codes >= 0x800))])
        offsets = np.append(ends[first], ends[-1]).astype(np.int32)
        text = codes.tobytes().decode("utf-32-le").encode()
        pieces = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(text)).dictionary_encode()
        ids, counts = self._encode_pieces(pieces.dictionary)
        piece = pieces.indices.to_numpy()
        easy_ids = ids[_ranges((np.cumsum(counts) - counts)[piece], counts[piece])]
        total = np.bincount(word[first], counts[piece], minlength=len(words)).astype(np.int64)
        if not hard.any():
            return easy_ids, total
        found = self.tokenizer.encode_batch(words.filter(pa.array(hard)).to_pylist(), add_special_tokens=False)
        hard_ids, total[hard] = _joined([e.ids for e in found])
        starts = np.zeros(len(words), np.int64)
        starts[~hard] = np.cumsum(total[~hard]) - total[~hard]
        starts[hard] = len(easy_ids) + np.cumsum(total[hard]) - total[hard]
        return np.concatenate([easy_ids, hard_ids])[_ranges(starts, total)], total

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Little-endian unsigned 32-bit ids of each text, then ``end_id``, as binary; NULL is an empty text."""
        lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        words, ends = lists.flatten().dictionary_encode(), np.cumsum(pc.list_value_length(lists).to_numpy())
        ids, counts = self._encode_words(words.dictionary)
        ids, counts = np.append(ids, np.uint32(end_id)), np.append(counts, 1)
        word = np.insert(words.indices.to_numpy(), ends, len(counts) - 1)
        lengths = counts[word]
        flat = ids[_ranges((np.cumsum(counts) - counts)[word], lengths)].astype("<u4")
        closed = np.cumsum(lengths)[ends + np.arange(len(ends))]
        offsets = np.concatenate([[0], 4 * closed]).astype(np.int64)
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])


_tokenizers: dict[int, WordTokenizer] = {}


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = 2, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, ids``: each text's ids as binary, 32 bits each, closed by ``end_id``; NULL text is empty."""
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition.value)
        if key not in _tokenizers:
            _tokenizers[key] = WordTokenizer(definition.value)
        for batch in batches:
            # Texts are encoded some megabytes at a time, which bounds memory.
            read = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)) // BATCH_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(read)) + 1).tolist(), len(batch)]
            for start, end in itertools.pairwise(cuts):
                part = batch.slice(start, end - start)
                ids = _tokenizers[key].encode(part["text"], end_id).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], names=["doc_id", "ids"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, "doc_id long, ids binary")


def _document_frequency(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts, last = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch["ids"]:
            terms = np.frombuffer(ids, "<u4")
            if terms.max() >= len(counts):
                counts = np.pad(counts, (0, int(terms.max()) + 1 - len(counts)))
                last = np.zeros(len(counts), np.int64)
            places = np.arange(len(terms))
            last[terms] = places
            counts[terms[last[terms] == places]] += 1  # a term counts where it occurs last
    used = np.flatnonzero(counts)
    yield pd.DataFrame({"term": used, "n": counts[used]})


class Shard:
    """Inverted index of a shard's documents; ``weights`` are the terms' inverse document frequencies.

    The scores of common terms are kept for all documents, so that adding them up needs no look-up.
    """

    def __init__(self, documents: list[np.ndarray], weights: np.ndarray, mean_length: float):
        self.documents, self.lengths = documents, np.array([len(d) for d in documents])
        owner = np.repeat(np.arange(len(documents)), self.lengths)
        pairs, counts = np.unique(np.concatenate(documents).astype(np.int64) * len(documents) + owner, return_counts=True)
        terms, self.owners = np.divmod(pairs, len(documents))
        norm = K1 * (1 - B + B * self.lengths[self.owners] / mean_length)
        self.scores = weights[terms] * counts * (K1 + 1) / (counts + norm)
        self.starts = np.searchsorted(terms, np.arange(len(weights) + 1))
        common = np.flatnonzero(np.diff(self.starts) > COMMON * len(documents))
        self.row = np.full(len(weights), -1)
        self.row[common] = np.arange(len(common))
        self.table, full = np.zeros((len(common), len(documents)), np.float32), self.row[terms] >= 0
        self.table[self.row[terms[full]], self.owners[full]] = self.scores[full]

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a term with the seed, best first by all of its terms, ties by position."""
        terms = np.unique(self.documents[seed])
        row = self.row[terms]
        total = self.table[row[row >= 0]].sum(axis=0, dtype=np.float64)
        spans = [slice(self.starts[t], self.starts[t + 1]) for t in terms[row < 0]]
        if spans:
            found = np.concatenate([self.owners[s] for s in spans])
            total += np.bincount(found, np.concatenate([self.scores[s] for s in spans]), minlength=len(unused))
        hits = np.flatnonzero((total > 0) & unused)
        return hits[np.argsort(-total[hits], kind="stable")]


def fill_sequences(documents: list[np.ndarray], weights: np.ndarray, mean_length: float,
                   size: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of pieces ``(document, start, length)``: each of ``size`` tokens, then powers of two."""
    index, unused = Shard(documents, weights, mean_length), np.ones(len(documents), bool)
    pieces, space, queue, following = [], size, [], 0
    seed = None
    while True:
        if not queue:
            while following < len(documents) and not unused[following]:
                following += 1
            if following == len(documents):
                break
            queue = [] if seed is None else index.neighbours(seed, unused)[::-1].tolist()
            if not queue:
                queue, seed = [following], None
        document = queue.pop()
        if not unused[document]:
            continue
        unused[document] = False
        seed = document if seed is None else seed
        start, length = 0, len(documents[document])
        while length - start >= space:
            pieces.append((document, start, space))
            yield pieces
            start, pieces, space = start + space, [], size
            seed, queue = None, []
        if start < length:
            pieces.append((document, start, length - start))
            space -= length - start
            seed = document if seed is None else seed
    while pieces:  # the largest power of two that the rest can fill, again and again
        total = sum(p[2] for p in pieces)
        room, taken = 1 << (total.bit_length() - 1), []
        while room:
            document, start, length = pieces.pop(0)
            used = min(room, length)
            taken.append((document, start, used))
            room -= used
            if used < length:
                pieces.insert(0, (document, start + used, length - used))
        yield taken


def pack(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = 2, with_ids: bool = True,
         id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents in sequences of ``size`` tokens: one row per piece, with its ids.

    Every token of every document is in exactly one piece. ``offset`` is the piece's place in its
    sequence, ``start`` its place in its document. A NULL or empty text is its end token alone. NULL and
    repeated ids are kept as they are. An empty table gives no pieces.
    """
    spark = docs.sparkSession
    tokens = stored(tokenize(docs, tokenizer_file, end_id, id_column, text), "tokens")
    rows, mean_length = tokens.agg(F.count(F.lit(1)), F.avg(F.length("ids") / 4)).first()
    # One count for each term of the vocabulary.
    seen = (tokens.select("ids").mapInPandas(_document_frequency, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).toPandas())
    frequency = np.zeros(int(seen["term"].max()) + 1 if rows else 0)
    frequency[seen["term"]] = seen["n"]
    weights = spark.sparkContext.broadcast(np.log(1 + (rows - frequency + 0.5) / (frequency + 0.5)))

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[list[tuple]]:
        waiting, held = [], 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].astype(object), batch["ids"]):
                waiting.append((None if pd.isna(doc_id) else int(doc_id), np.frombuffer(ids, "<u4")))
                held += len(ids) // 4
                if held >= SHARD_TOKENS:
                    yield waiting
                    waiting, held = [], 0
        if waiting:
            yield waiting

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 36
        for shard in shards(batches):
            names, documents, rows = [d for d, _ in shard], [i for _, i in shard], []
            for pieces in fill_sequences(documents, weights.value, mean_length, size):
                offset = 0
                for document, start, length in pieces:
                    ids = documents[document][start:start + length]
                    rows.append((names[document], start, length, zlib.crc32(ids.tobytes()), len(documents[document]),
                                 number, offset, ids.astype(np.int32) if with_ids else None))
                    offset += length
                number += 1
            made = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECE_SCHEMA.split(", ")])
            yield made.astype({"doc_id": "Int64"})

    return tokens.mapInPandas(packed, PIECE_SCHEMA)
