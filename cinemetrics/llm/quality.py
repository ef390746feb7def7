"""Quality rules whose cutoffs keep the share of wrongly rejected documents under a limit.

Each rule compares one share of a text, such as its symbols, with a cutoff.  Cutoffs are chosen per
stratum on labelled documents.  Beginning with the mildest cutoff, an exact binomial test asks
whether the share of good documents that it rejects lies under the limit; the sequence ends at the
first cutoff that fails.  As a fixed sequence needs no correction within a rule, the error level is
divided by the number of rules and strata only.  Among the cutoffs that passed, the one that best
parts poor from good documents is taken, and the mildest of equals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.llm.common import stored

REJECTED = 0.02  # good documents that a rule may reject in a stratum
WORTH = 10  # poor documents that a cutoff must reject for each good one, by share of their kind
ERROR = 0.05  # chance that any rule in any stratum rejects more than that
CUTOFFS = [round(0.98 * 0.85**i, 6) for i in range(30)]  # mildest first
SHARES = ("symbols", "capitals", "exclamations", "repeated_lines", "repeated_words", "odd_lengths")
ALL = "*"  # the stratum of all documents, whose cutoffs other strata may take over

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SPACE = b" \t\n\v\f\r"
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123))


def _repeated_words(words: list[bytes]) -> int:
    """Words inside a three-word window that occurs at least twice."""
    if len(words) < 4:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words))
    with np.errstate(over="ignore"):
        windows = (codes[:-2] * 1_000_003 + codes[1:-1]) * 998_244_353 + codes[2:]
    _, number, count = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    at = np.flatnonzero(count[number] > 1)
    for i in range(3):
        covered[at + i] = True
    return int(covered.sum())


def measure(text: str | None) -> tuple[list[int], list[float]]:
    """The counts ``COUNTS`` and the shares ``SHARES`` of a text; NULL counts as empty.

    Words are runs without ASCII white space.  A repeated line is one with a word that equals an
    earlier line.
    """
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    size = len(text) - (len(data) - len(data.translate(None, _SPACE)))
    symbols = len(data) - len(data.translate(None, b"#*$%&|<>"))
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated_lines = len(lines) - len(set(lines))
    repeated = _repeated_words(words)
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    letters = len(data) - len(data.translate(None, _LETTERS))
    n = max(len(words), 1)
    shares = [
        symbols / max(size, 1),
        capitals / max(letters, 1),
        min(1.0, data.count(b"!") / n),
        repeated_lines / max(len(lines), 1),
        repeated / n,
        sum(len(x) < 2 or len(x) > 30 for x in words) / n,
    ]
    return [len(words), size, symbols, repeated_lines, repeated], shares


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [measure(text) for text in batch.column(2).to_pylist()]
        counts = [pa.array([x[0][i] for x in found], pa.int64()) for i in range(len(COUNTS))]
        shares = pa.array([x[1] for x in found], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *counts, shares],
            ["doc_id", "stratum", *COUNTS, "shares"],
        )


def binomial_tail(count: int, total: int, rate: float) -> float:
    """Exact probability of at most ``count`` successes in ``total`` trials."""
    if count >= total:
        return 1.0
    log = math.lgamma(total + 1) - math.lgamma(count + 1) - math.lgamma(total - count + 1)
    term = math.exp(log + count * math.log(rate) + (total - count) * math.log1p(-rate))
    tail = 0.0
    for k in range(count, -1, -1):
        tail += term
        term *= k / (total - k + 1) * (1 - rate) / rate
        if k < rate * total and term < tail * 1e-15:
            break
    return min(tail, 1.0)


def cutoff(good: np.ndarray, poor: np.ndarray, level: float, general: float = math.inf) -> float:
    """The cutoff of one rule in one stratum, or infinity if none passes.

    ``general`` is taken if no cutoff parts the stratum's own documents and this one passes there.

    ``good[i]`` and ``poor[i]`` count labelled documents above exactly the first i cutoffs when
    these are put in rising order.
    """
    best, chosen, spare = 0.0, math.inf, math.inf
    above_good, above_poor = good[::-1].cumsum(), poor[::-1].cumsum()
    for i, value in enumerate(CUTOFFS):
        if binomial_tail(int(above_good[i]), int(good.sum()), REJECTED) > level:
            break
        if value == general:
            spare = general
        gain = above_poor[i] / max(poor.sum(), 1) - WORTH * above_good[i] / max(good.sum(), 1)
        if gain > best:
            best, chosen = gain, value
    return chosen if chosen < math.inf else spare


def _chooser(level: float, general: list[float]):
    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        limits = []
        for rule in range(len(SHARES)):
            counts = np.zeros((2, len(CUTOFFS) + 1))
            own = rows[rows["rule"] == rule]
            np.add.at(counts, (own["quality"].to_numpy(), own["step"].to_numpy()), own["count"].to_numpy())
            limits.append(cutoff(counts[1], counts[0], level, general[rule]))
        return pd.DataFrame({"stratum": [rows["stratum"].iloc[0]], "limits": [limits]})

    return choose


def cutoffs(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """(stratum, limits): the cutoffs of all rules for each stratum with labelled documents.

    ``labels`` has doc_id and quality (1 good, 0 poor); of several labels the lowest counts.  Only
    counts per stratum, rule and cutoff are gathered.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rising = F.array(*map(F.lit, sorted(CUTOFFS)))
    steps = measured.join(known, "doc_id").select(
        F.explode(F.array("stratum", F.lit(ALL))).alias("stratum"), "quality",
        F.posexplode("shares").alias("rule", "share"),
    ).withColumn("step", F.size(F.filter(rising, lambda x: x < F.col("share"))))
    counts = stored(steps.groupBy("stratum", "rule", "quality", "step").count(), "rule_counts")
    tests = max(1, counts.select("stratum").distinct().count()) * len(SHARES)

    def chosen(part: DataFrame, general: list[float]) -> DataFrame:
        return part.groupBy("stratum").applyInPandas(
            _chooser(ERROR / tests, general), "stratum string, limits array<double>"
        )

    none = [math.inf] * len(SHARES)
    general = chosen(counts.where(F.col("stratum") == ALL), none).first()
    return chosen(counts.where(F.col("stratum") != ALL), general.limits if general else none)


def quality_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """(doc_id, counts, base_failed, kept, broken_rules) for every row of ``docs(doc_id, text)``.

    ``base_failed``: fewer than 50 words, or over half of them in repeated three-word windows.
    ``kept`` is false for those and for documents over a cutoff of their stratum, the column named
    ``stratum``.  A stratum without a cutoff of its own for a rule uses the one for all documents
    together if that passes the test on the stratum's good documents; else the rule is off there.
    """
    measured = stored(
        docs.select(
            F.col("doc_id").cast("long"), F.coalesce(F.col(stratum).cast("string"), F.lit("")), "text"
        ).mapInArrow(
            _measure,
            f"doc_id long, stratum string, {', '.join(f'{x} long' for x in COUNTS)}, shares array<double>",
        ),
        "measured",
    )
    chosen = stored(cutoffs(measured, labels), "cutoffs")
    broken = F.expr("sequence(0, size(shares) - 1)")
    judged = measured.join(chosen, "stratum", "left").withColumn("broken", F.filter(
        broken, lambda i: F.element_at("shares", i + 1) > F.coalesce(F.element_at("limits", i + 1), F.lit(math.inf))
    ))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    names = F.array(*map(F.lit, SHARES))
    return judged.withColumn("base_failed", failed).select(
        "doc_id", *COUNTS, "base_failed",
        (~F.col("base_failed") & (F.size("broken") == 0)).alias("kept"),
        F.transform("broken", lambda i: F.element_at(names, i + 1)).alias("broken_rules"),
    )
