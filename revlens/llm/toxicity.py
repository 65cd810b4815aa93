"""Toxicity scores from confirmed toxic examples and unlabelled text.

A linear model over the words of a text and their beginnings is trained by
non-negative positive-unlabelled learning: with the share ``prior`` of toxic
texts, the risk on clean text is the risk of the unlabelled sample as clean
minus ``prior`` times that of the toxic examples as clean, and is kept from
falling below zero.  Texts confirmed as clean are not used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.words import chunks, mixed, powers

#: Feature slots; words and beginnings are hashed into them.
SLOTS = 1 << 20
#: Beginnings of a word, in bytes, that are features beside the whole word.
BEGINNINGS = (4, 5, 6)
#: Bounds of the training sample, in texts.
MAX_TOXIC = 3_000
MAX_UNLABELLED = 9_000
#: Least number of toxic examples, near copies apart, that a feature must occur in: fewer prove nothing.
MIN_TEXTS = 5
THRESHOLD = 0.7


def features(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, slot) of every word and word beginning, repeats included."""
    data = np.frombuffer(b" ".join(encoded) + b" ", dtype=np.uint8)
    text_starts = np.cumsum([0] + [len(x) + 1 for x in encoded])
    # Letters, digits and all bytes beyond ASCII belong to words.
    in_word = np.zeros(256, dtype=bool)
    in_word[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
    inside = np.concatenate([[False], in_word[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    text = np.searchsorted(text_starts, starts, side="right") - 1
    values = powers(64)[1:]
    slots, texts = [], []
    longest = 24  # a word is told by its first bytes and its length
    whole = np.zeros(len(starts), dtype=np.uint64)
    sizes = ends - starts
    for i in range(longest):
        live = sizes > i
        if not live.any():
            break
        whole[live] += (data[starts[live] + i].astype(np.uint64) + np.uint64(1)) * values[i]
        if i + 1 in BEGINNINGS:
            slots.append(mixed(whole[live] + np.uint64(i + 1)))
            texts.append(text[live])
    slots.append(mixed(whole + sizes.astype(np.uint64) * values[-1]))
    texts.append(text)
    return np.concatenate(texts), (np.concatenate(slots) % np.uint64(SLOTS)).astype(np.int64)


def without_copies(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The first of every group of near copies, told by the distinct slots of each text.

    Texts with three equal least hashes of their slots are compared, and count
    as copies if they share more than half of all their slots.
    """
    factors = np.random.default_rng(13).integers(0, 1 << 63, (24, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    kept: list[np.ndarray] = []
    met: dict[tuple[int, ...], int] = {}
    for slots in texts:
        if len(slots):
            least = (slots.astype(np.uint64) * factors).min(axis=1).reshape(-1, 3)
            keys = [(i, *three) for i, three in enumerate(least.tolist())]
            others = (kept[i] for i in {met[k] for k in keys if k in met})
            if any(3 * len(np.intersect1d(slots, o, assume_unique=True)) > len(slots) + len(o) for o in others):
                continue
            for key in keys:
                met.setdefault(key, len(kept))
        kept.append(slots)
    return kept


@dataclass
class ToxicityModel:
    """Weights of the slots that matter, sorted by slot, and the bias."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each whole text is toxic; a null text counts as empty."""
        table = np.zeros(SLOTS, dtype=np.float32)
        table[self.slots] = self.weights
        logits = np.full(len(texts), self.bias)
        for first, encoded in chunks(texts):
            text, slot = features(encoded)
            hit = table[slot] != 0
            # Each feature counts once for a text, however often it occurs.
            seen = np.unique(text[hit] * SLOTS + slot[hit])
            logits[first : first + len(encoded)] += np.bincount(
                seen // SLOTS, table[seen % SLOTS], minlength=len(encoded)
            )
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit(
    toxic: list[np.ndarray],
    unlabelled: list[np.ndarray],
    prior: float,
    steps: int = 400,
    rate: float = 0.05,
    decay: float = 1e-5,
) -> ToxicityModel:
    """Train on the distinct slots of each text; near copies of a toxic text count once.

    Only slots whose texts are mostly toxic, beyond chance, get a
    weight: others tell nothing and would add up to noise in long texts.
    """
    if not toxic or not unlabelled:
        return ToxicityModel(np.array([], dtype=np.int64), np.array([]), -4.0)
    toxic = without_copies(toxic)
    n_p, n_u = len(toxic), len(unlabelled)
    in_toxic = np.bincount(np.concatenate(toxic), minlength=SLOTS) / n_p
    in_all = np.bincount(np.concatenate(unlabelled), minlength=SLOTS) / n_u
    spread = np.sqrt((in_all + 1 / n_u) / n_p)
    kept = np.flatnonzero((prior * in_toxic > 0.5 * in_all) & (in_toxic - in_all > 5 * spread) & (in_toxic * n_p >= MIN_TEXTS - 0.5))
    place = np.full(SLOTS, -1)
    place[kept] = np.arange(len(kept))
    rows = [place[s] for s in (*toxic, *unlabelled)]
    rows = [r[r >= 0] for r in rows]
    text, slot = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows)

    weights, bias = np.zeros(len(kept)), -1.0
    moments = np.zeros((2, len(kept) + 1))
    for step in range(1, steps + 1):
        logit = np.bincount(text, weights[slot], minlength=len(rows)) + bias
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        # Log loss: as toxic -log(p), as clean -log(1 - p).
        clean_risk = -np.log1p(-np.minimum(p, 1 - 1e-9))
        excess = clean_risk[n_p:].mean() - prior * clean_risk[:n_p].mean()
        push = np.zeros(len(rows))
        if excess >= 0:
            push[:n_p] = prior * (p[:n_p] - 1) / n_p - prior * p[:n_p] / n_p
            push[n_p:] = p[n_p:] / n_u
        else:  # the clean risk is overfitted: step back from it
            push[:n_p] = prior * p[:n_p] / n_p
            push[n_p:] = -p[n_p:] / n_u
        gradient = np.append(np.bincount(slot, push[text], minlength=len(kept)) + decay * weights, push.sum())
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.999 * moments[1] + 0.001 * gradient**2
        move = rate * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        weights, bias = np.maximum(weights - move[:-1], 0), bias - move[-1]
    return ToxicityModel(kept, weights, float(bias))


def _distinct_slots(texts: list[str | None]) -> list[np.ndarray]:
    out = []
    for _, encoded in chunks(texts):
        text, slot = features(encoded)
        seen = np.unique(text * SLOTS + slot)
        out += np.split(seen % SLOTS, np.searchsorted(seen // SLOTS, np.arange(1, len(encoded))))
    return out


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: by the checksum of its id, a third of all."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> ToxicityModel:
    """Model from documents that are not held out.

    The sample is bounded: ``MAX_TOXIC`` documents labelled toxic and
    ``MAX_UNLABELLED`` documents whatever their label, those whose hashed ids
    come first.  ``prior`` defaults to the toxic share of the usable labels.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    if prior is None:
        prior = usable.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0

    def first_by_hash(ids: DataFrame, n: int, seed: int) -> DataFrame:
        return ids.distinct().orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(n)

    toxic = first_by_hash(usable.where("toxic = 1").select("doc_id"), MAX_TOXIC, 1)
    rest = docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id")
    sample = toxic.withColumn("is_toxic", F.lit(True)).union(
        first_by_hash(rest, MAX_UNLABELLED, 2).withColumn("is_toxic", F.lit(False))
    )
    @F.pandas_udf("array<int>")
    def slots(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(_distinct_slots(batch.tolist()), dtype=object)

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[bool, list[np.ndarray]] = {True: [], False: []}
        for batch in batches:
            for flag, row in zip(batch["is_toxic"], batch["slots"]):
                found[bool(flag)].append(row)
        model = fit(found[True], found[False], prior)
        yield pd.DataFrame({"slot": np.append(model.slots, -1), "weight": np.append(model.weights, model.bias)})

    # At most MAX_TOXIC + MAX_UNLABELLED documents are broadcast by id and fitted in one task.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("is_toxic", slots("text").alias("slots"))
    rows = chosen.repartition(1).mapInPandas(fitted, "slot long, weight double").orderBy("slot").toPandas()
    return ToxicityModel(rows["slot"].to_numpy()[1:], rows["weight"].to_numpy()[1:], float(rows["weight"].iloc[0]))


def scored(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the score of each whole text from 0 to 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.scores(batch.tolist()))

    return docs.withColumn("toxicity", score(F.col(text)))
