"""Toxicity scores from a linear classifier that is regularised by counterfactuals.

The features of a text are its words and their beginnings.  A logistic regression learns their
weights from labelled documents.  Group names in those documents are swapped for names of other
groups, and the training penalises every change of score that such a swap causes.  A neutral
mention of a group then does not make a text look toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 20_000  # labelled documents that the classifier is fitted on, at most
BUCKETS = 1 << 18  # hashed features
WORDS_KEPT = 200_000  # words whose features a task remembers
BEGINNINGS = (3, 4, 5, 6)  # lengths of word beginnings
STEPS = 1500  # training steps
BATCH = 128  # examples in a step
RATE = 0.02  # step size at the start; it falls to zero
RIDGE = 1e-3
LEAST = 3  # examples that a feature must occur in
SWAP_PENALTY = 1.0

# Names of groups of people that may be swapped for one another.
GROUPS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "transgender"),
    ("gay", "lesbian", "bisexual", "straight", "queer", "heterosexual", "homosexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "catholic", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "catholics", "atheists"),
    ("black", "white", "asian", "latino", "african", "european", "american", "arab"),
    ("immigrant", "refugee", "foreigner", "native"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("deaf", "blind", "disabled", "autistic"),
    ("old", "young", "elderly", "teenage"),
)
_GROUP_OF = {name: names for names in GROUPS for name in names}
_WORD = re.compile(r"[^\W\d_]+")


def _word_features(word: str) -> tuple[int, ...]:
    grams = [f"{word} ", *(word[:n] for n in BEGINNINGS if n < len(word))]
    return tuple(xxhash.xxh3_64_intdigest(x) % BUCKETS for x in grams)


def features(text: str | None, of_word: Callable = _word_features) -> np.ndarray:
    """Distinct feature numbers of a text; ``of_word`` may remember the features of words."""
    found: set[int] = set()
    for word in set(_WORD.findall((text or "").lower())):
        found.update(of_word(word))
    return np.fromiter(found, np.int32, len(found))


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    of_word = lru_cache(WORDS_KEPT)(_word_features)
    for batch in batches:
        texts = batch.column(0).to_pylist()
        names = [sorted(_GROUP_OF.keys() & _WORD.findall((x or "").lower())) for x in texts]
        columns = [pa.array([features(x, of_word) for x in texts], pa.list_(pa.int32())), *batch.columns[1:]]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(names, pa.list_(pa.string()))], ["features", "toxic", "doc_id", "names"]
        )


def fit(examples: list[np.ndarray], toxic: np.ndarray, names: list[list[str]]) -> np.ndarray:
    """Feature weights, with the intercept last.

    Loss: mean log loss, plus a ridge, plus the mean squared change of score when a group name in
    an example is swapped for each other name of its group.
    """
    weights = np.zeros(BUCKETS + 1)
    if not len(examples):
        weights[-1] = -10.0  # nothing was labelled, so nothing looks toxic
        return weights
    swaps = Counter((a, b) for x in names for a in x for b in _GROUP_OF[a] if a != b)
    changes = [([*_word_features(a)], [*_word_features(b)], n / len(examples)) for (a, b), n in swaps.items()]
    swapped = {i for old, new, _ in changes for i in old + new}
    known = np.bincount(np.concatenate(examples), minlength=BUCKETS) >= LEAST
    known[[*swapped]] = True
    examples = [x[known[x]] for x in examples]

    random = np.random.default_rng(7)
    order = np.zeros(0, np.int64)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    share = toxic.mean()
    weights[-1] = np.log((share + 1e-3) / (1 - share + 1e-3))
    for step in range(1, STEPS + 1):
        if len(order) < BATCH:
            order = np.concatenate([order, random.permutation(len(examples))])
        batch, order = order[:BATCH], order[BATCH:]
        row = np.repeat(np.arange(len(batch)), [len(examples[i]) for i in batch])
        column = np.concatenate([examples[i] for i in batch])
        scores = np.bincount(row, weights[column], len(batch)) + weights[-1]
        errors = (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - toxic[batch]) / len(batch)
        slope = RIDGE * weights
        slope[:-1] += np.bincount(column, errors[row], BUCKETS)
        slope[-1] = errors.sum()
        for old, new, weight in changes:
            change = 2 * SWAP_PENALTY * weight * (weights[new].sum() - weights[old].sum())
            np.add.at(slope, new, change)
            np.add.at(slope, old, -change)
        first += 0.1 * (slope - first)
        second += 0.01 * (slope**2 - second)
        pace = RATE * (1 - step / (STEPS + 1)) / (1 - 0.9**step)
        weights -= pace * first / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weights fitted on all rows of a partition."""
    schema = pa.schema([("features", pa.list_(pa.int32())), ("toxic", pa.int32()), ("names", pa.list_(pa.string()))])
    rows = pa.Table.from_batches([batch.select(schema.names).cast(schema) for batch in batches], schema)
    examples = [x.values.to_numpy() for x in rows["features"]]
    weights = fit(examples, rows["toxic"].to_numpy().astype(float), rows["names"].to_pylist())
    yield pa.record_batch([pa.array([weights.tobytes()])], ["weights"])


def train(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit on ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    At most ``SAMPLE`` labelled documents are used, chosen by a hash of their id; of several labels
    of a document the highest counts.  One task gets the sample and fits the weights; only these reach
    the driver.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic", "doc_id")
    rows = texts.mapInArrow(_featurize, "features array<int>, toxic int, doc_id long, names array<string>")
    # The order of the examples matters a little, so it must not depend on the shuffle.
    fitted = rows.repartition(1).sortWithinPartitions("doc_id", "features").mapInArrow(_fit_sample, "weights binary")
    learned = fitted.first()
    return np.frombuffer(learned[0]) if learned else fit([], np.zeros(0), [])


def _scorer(weights):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, of_word = weights.value, lru_cache(WORDS_KEPT)(_word_features)
        for batch in batches:
            raw = [learned[features(x, of_word)].sum() for x in batch.column(1).to_pylist()]
            scores = 1 / (1 + np.exp(-np.clip(np.array(raw, float) + learned[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return score


def toxicity_scores(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) for every row of ``docs(doc_id, text)``; a NULL text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _scorer(shared), "doc_id long, score double"
    )


def _keeper(weights, limit: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def pairs() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                held.append(batch)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"]], ["doc_id", "text"])

        for scored in _scorer(weights)(pairs()):
            yield held.pop().filter(pa.array(scored.column(1).to_numpy() < limit))

    return keep


def without_toxic(docs: DataFrame, weights: np.ndarray, limit: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    return docs.mapInArrow(_keeper(shared, limit), docs.schema)
