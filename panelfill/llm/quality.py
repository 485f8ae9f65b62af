"""Text quality learned from trusted good texts and unlabelled ones.

Bad texts are rarely labelled, and what the web holds is a mixture of both. The share of good texts in it, the
class prior, is estimated first: a classifier that tells trusted from unlabelled texts ranks them, and where
the unlabelled ones are rarest beside the trusted ones, the ratio of both is the prior. Then the unbiased risk is
minimised: the loss of trusted texts taken as good, plus that of unlabelled texts taken as bad, less the part
of it that good texts have. That difference can't be negative for real, so no step may make it so.

Losses and their derivatives are sums over all texts, which each step of Newton's method adds up in one pass.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfill.llm.common import stored

#: Passes over the texts' features for one fit; most fits need about ten.
PASSES = 25
#: Weight of the squared weights beside the loss of one text.
PENALTY = 0.1
BINS = 1_000
#: Share of the trusted texts that have to lie above a score for the prior to be read there.
LEAST_SHARE = 0.3
#: Kinds of bytes: each is a lower-case letter, capital, digit, blank, line end, comma or full stop, other mark of a
#: sentence, other sign, control character or part of a longer character.
KINDS = 10
_KIND = np.full(256, 8, np.uint8)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b",.", b"!?;:'\"()-")):
    _KIND[list(_bytes)] = _kind
_KIND[[b for b in range(33, 127) if _KIND[b] == 8]] = 7
_KIND[128:] = 9
FEATURES = KINDS * KINDS + 11


def features(text: str | None) -> np.ndarray:
    """What a text looks like, whatever its language: numbers from 0 to about 1; an empty text has a mark alone."""
    row = np.zeros(FEATURES, np.float32)
    if not text:
        row[-1] = 1
        return row
    data = text.encode()
    kinds = _KIND[np.frombuffer(data, np.uint8)].astype(np.int64)
    pairs = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
    row[:KINDS * KINDS] = np.sqrt(pairs / max(1, len(data) - 1))
    words, lines = data.split(), data.split(b"\n")
    distinct, count = len(set(words)), max(1, len(words))
    repeated = sum(map(bytes.__eq__, words[:-1], words[1:])) / count
    squeezed = min(1.0, len(zlib.compress(data, 1)) / len(data))
    length = np.log1p(len(data)) / 16
    row[KINDS * KINDS:] = (1, distinct / count, (distinct / count) ** 2, repeated, repeated ** 0.5, squeezed, squeezed ** 2, length,
                           1 - len(set(lines)) / len(lines), min(1, len(data) / count / 50), 0)
    return row


def _described(text: str) -> Column:
    @F.pandas_udf("binary")
    def udf(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).tobytes() for t in texts])

    return udf(F.col(text))


def _table(rows: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.float32).reshape(len(rows), FEATURES).astype(np.float64)


def _chance(z: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(z / 2)


def _sums(weights: np.ndarray) -> Callable:
    """For trusted and for all texts: number, loss as bad, sums of features, slope and curvature of that loss."""
    upper = np.triu_indices(FEATURES)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 2 + 2 * FEATURES + len(upper[0])))
        for batch in batches:
            table, trusted = _table(batch["features"]), batch["trusted"].to_numpy(bool)
            for row, own in zip(total, (table[trusted], table)):
                z = own @ weights
                p = _chance(z)
                row += np.concatenate([[len(own), np.logaddexp(0, z).sum()], own.sum(axis=0), p @ own,
                                       ((own * (p * (1 - p))[:, None]).T @ own)[upper]])
        yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    return run


def _pass(rows: DataFrame, weights: np.ndarray) -> list[tuple]:
    """Means of the sums of ``_sums``, for trusted and for all texts: loss, features, slope, curvature; and the number."""
    found = (rows.mapInPandas(_sums(weights), "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
             .toPandas().sort_values("place")["value"].to_numpy())
    sides, upper = [], np.triu_indices(FEATURES)
    for count, *sums in found.reshape(2, -1):
        loss, plain, slope, half = np.split(np.array(sums) / max(1.0, count), np.cumsum([1, FEATURES, FEATURES]))
        curve = np.zeros((FEATURES, FEATURES))
        curve[upper] = half
        sides.append((loss[0], plain, slope, curve + np.triu(curve, 1).T, count))
    return sides


def fit(rows: DataFrame, prior: float | None) -> np.ndarray:
    """Weights of the features with the least risk under the class prior.

    Without a prior, the weights tell trusted from unlabelled texts.
    """
    weights, kept, least, step, at_edge = np.zeros(FEATURES), None, np.inf, np.zeros(FEATURES), False
    for _ in range(PASSES):
        (good_loss, good, good_slope, good_curve, _), (loss, _, slope, curve, count) = _pass(rows, weights)
        if prior is None:
            as_bad, risk = loss, loss + good_loss - good @ weights
            slope, curve = slope + good_slope - good, curve + good_curve
        else:  # the curvature of the trusted texts' two losses cancels out
            as_bad, risk = loss - prior * good_loss, loss - prior * (good @ weights)
            slope = slope - prior * good
        pull = PENALTY / max(1.0, count)
        risk += pull * (weights @ weights)
        if as_bad < 0 or risk > least:
            step, at_edge = step / 2, at_edge or as_bad < 0
        else:
            kept, least = weights, risk
            if at_edge:  # all further steps lead to negative risks
                break
            slope = slope + 2 * pull * weights
            step = -np.linalg.solve(curve + 2 * pull * np.eye(FEATURES), slope)
        if -(step @ slope) < 1e-7:
            break
        weights = kept + step
    return kept


def class_prior(rows: DataFrame, weights: np.ndarray) -> float:
    """Share of good texts among all: the least ratio of unlabelled to trusted texts above any score."""
    @F.pandas_udf("int")
    def place(table: pd.Series) -> pd.Series:
        return pd.Series((_chance(_table(table) @ weights) * (BINS - 1)).astype(np.int32))

    counts = (rows.groupBy(place("features").alias("bin")).agg(F.count_if("trusted").alias("trusted"), F.count(F.lit(1)).alias("every"))
              .toPandas().sort_values("bin", ascending=False))
    above = counts[["trusted", "every"]].cumsum() / counts[["trusted", "every"]].sum()
    above = above[above["trusted"] >= LEAST_SHARE]
    return float(min(1.0, (above["every"] / above["trusted"]).min())) if len(above) else 1.0


def score_quality(docs: DataFrame, trusted: DataFrame, is_training: Column, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """How likely each text is good: ``doc_id, trained, score`` with a score from 0 to 1.

    ``trusted`` holds the ids of texts known to be good. Both kinds are learned from the rows where
    ``is_training`` holds; all of them count, none is sampled. A NULL text is empty; empty texts have a weight of
    their own. Rows without an id can't be trusted. Without a trusted text every score is one half. Repeated rows
    each give a row.
    """
    described = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(is_training, F.lit(False)).alias("trained"),
                            _described(text).alias("features"))
    known = trusted.select(F.col(id_column).cast("long").alias("good_id")).where("good_id is not null").distinct()
    rows = stored(described.join(known, F.col("trained") & (F.col("doc_id") == F.col("good_id")), "left")
                  .select("doc_id", "trained", "features", F.col("good_id").isNotNull().alias("trusted")), "text-features")
    learned = rows.where("trained")
    weights = np.zeros(FEATURES)
    if learned.where("trusted").limit(1).count():
        # Copies of a text stay on one side, so that the prior is read from texts the classifier hasn't seen.
        half = F.pmod(F.xxhash64("features"), F.lit(2)) == 0
        weights = fit(learned, class_prior(learned.where(~half), fit(learned.where(half), None)))

    @F.pandas_udf("double")
    def score(table: pd.Series) -> pd.Series:
        return pd.Series(_chance(_table(table) @ weights))

    return rows.select("doc_id", "trained", score("features").alias("score"))
