"""Language identification by a mixture of languages, fitted to each document.

A document's character trigrams are taken as draws from several languages. Expectation-maximisation
estimates the proportions; then the set of languages is chosen that has the best likelihood after a
penalty for each further language, as noise alone always gives small proportions to all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 16
#: Labelled rows per language that the model is fitted on; about so many, chosen by a hash of the text.
SAMPLE_ROWS = 3_000
SMOOTHING = 0.02
EM_STEPS = 30
SCORE_SCHEMA = "lang_pred string, score double, languages array<string>, proportions array<double>"


def trigram_buckets(text: str) -> np.ndarray:
    """Bucket of every trigram that holds a letter; lower case, all else than letters is one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    seen, at = np.unique(codes, return_inverse=True)
    letters = np.array([chr(c).isalpha() for c in seen], bool)
    codes = np.where(letters, seen, 0).astype(np.uint64)[at] if len(seen) else codes.astype(np.uint64)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0)
    codes = np.concatenate([[np.uint64(0)], codes[keep], [np.uint64(0)]]).astype(np.uint64)
    grams = (codes[:-2] << np.uint64(42)) | (codes[1:-1] << np.uint64(21)) | codes[2:]
    grams = grams[grams > 0]
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            counts = totals.setdefault(lang, np.zeros(BUCKETS))
            # Roots keep one long text that repeats itself from outweighing all others.
            counts += np.sqrt(np.bincount(trigram_buckets(text), minlength=BUCKETS))
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": lang, "bucket": used, "n": counts[used]})


class LanguageModel:
    """Trigram log-probabilities of each language, smoothed; rows in order of ``names``."""

    def __init__(self, names: list[str], counts: np.ndarray):
        self.names = names
        smooth = counts + SMOOTHING
        self.likelihood = (smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float64)  # bucket x language

    def proportions(self, text: str | None) -> np.ndarray | None:
        """Each language's share of the text; None without letters or languages."""
        grams = trigram_buckets(text) if text else np.zeros(0, np.int64)
        if not len(grams) or not self.names:
            return None
        grams, counts = np.unique(grams, return_counts=True)
        seen, total = self.likelihood[grams], counts.sum()

        def fit(chosen: np.ndarray) -> tuple[float, np.ndarray]:
            table, share = seen[:, chosen], np.full(len(chosen), 1 / len(chosen))
            if len(chosen) > 1:
                for _ in range(EM_STEPS):
                    mixed = table @ share
                    fresh = share * ((counts / mixed) @ table) / total
                    moved, share = np.abs(fresh - share).max(), fresh
                    if moved < 1e-3:
                        break
            return float(counts @ np.log(table @ share)), share

        _, share = fit(np.arange(len(self.names)))
        order, best = np.argsort(-share, kind="stable"), (-math.inf, None, None)
        for size in range(1, len(order) + 1):
            chosen = np.sort(order[:size])
            likelihood, fitted = fit(chosen)
            value = likelihood - 0.5 * (size - 1) * math.log(total) * PENALTY
            if value <= best[0]:
                break
            best = (value, chosen, fitted)
        result = np.zeros(len(self.names))
        result[best[1]] = best[2]
        return result


#: Weight of the penalty. Neighbouring trigrams share letters, so they are not independent draws.
PENALTY = 3.0


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fits the model on rows of ``lang, text``; rows with a NULL in either are left out.

    What reaches the driver is one count for each language and trigram bucket.
    """
    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    sizes = rows.groupBy("lang").count().withColumnRenamed("count", "rows_of_lang")
    # A third of all rows may be one language: the hash picks rows without ranking them in one task.
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = (rows.join(F.broadcast(sizes), "lang") if sizes.count() <= BUCKETS else rows.join(sizes, "lang"))
    counts = (sample.where(chance < F.lit(float(sample_rows)) / F.col("rows_of_lang")).select("lang", "text")
              .mapInPandas(_count, "lang string, bucket long, n double")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counts["lang"].unique())
    table = np.zeros((len(names), BUCKETS))
    table[np.searchsorted(names, counts["lang"].to_numpy(str)) if names else [], counts["bucket"]] = counts["n"]
    return LanguageModel(names, table)


def has_letter(text: str) -> Column:
    """Whether a text has a letter, as the trigrams see it; not NULL."""

    @F.pandas_udf("boolean")
    def udf(texts: pd.Series) -> pd.Series:
        return pd.Series([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)

    return udf(F.col(text))


def detect(df: DataFrame, text: str, model: LanguageModel) -> Column:
    """Column of ``lang_pred, score, languages, proportions`` for a text column.

    ``lang_pred`` is the language with the largest share and ``score`` that share; the lists hold the
    chosen set, largest first. Texts that are NULL or have no letter give ``und``, 0 and empty lists,
    as do all texts if nothing was learned. The whole text is read.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(SCORE_SCHEMA)
    def udf(texts: pd.Series) -> pd.DataFrame:
        rows, own = [], shared.value
        for value in texts:
            share = own.proportions(value)
            if share is None:
                rows.append((UNKNOWN, 0.0, [], []))
                continue
            order = [i for i in np.argsort(-share, kind="stable") if share[i] > 0]
            rows.append((own.names[order[0]], min(1.0, float(share[order[0]])), [own.names[i] for i in order],
                         [float(share[i]) for i in order]))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "languages", "proportions"])

    return udf(F.col(text))
