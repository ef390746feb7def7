"""Phrase mining and source comparison against plain counting, on rows made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cinemetrics.llm import divergence, phrases

SCHEMA = "text string, lang string, source string"


def lower(text):
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Random texts with a hot source and a hot language, and odd rows."""
    rng = np.random.default_rng(3)
    words = ["Is", "it", "a", "a", "new", "york", "état", "x1y", "Öl", "🙂", "or", "--"] + [f"w{i}" for i in range(30)]
    made = []
    for i in range(400):
        chosen = rng.choice(words, rng.integers(1, 40), p=1 / np.arange(3, len(words) + 3) / (1 / np.arange(3, len(words) + 3)).sum())
        text = "".join(word + rng.choice([" ", "  ", "\t", ", ", ".", "\n"], p=[0.8, 0.04, 0.04, 0.04, 0.04, 0.04]) for word in chosen)
        made.append((text, "en" if i % 3 else "fr", "hot" if i % 2 else f"s{i % 7}"))
    made += [("new york new york new york", "en", "hot")] * 30  # equal texts
    made += [(None, "en", "only NULL"), ("", None, None), ("a a a a a a", None, "s"), ("?", "xx", "a"), (". . .", "xx", "b")]
    return made + [("w1 " * 20_000, "fr", "long")]


def plain_phrases(rows, support, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= support}
        inner = {
            long[i:j] for long, a in frequent.items() for i in range(len(long)) for j in range(i + 2, len(long) + 1)
            if j - i < len(long) and found[long[i:j]] <= a
        }
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, p.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("shards", [1, 5])
def test_phrases_match_plain_counts(spark, rows, shards):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = phrases.collocations(docs, support=12, top=40, shards=shards).collect()
    assert sorted(map(tuple, found)) == sorted(plain_phrases(rows, 12, 40))
    assert len(found) > 50


def test_shuffled_counts_have_short_codes():
    batch = pa.record_batch([pa.array([7, 7]), pa.array(["to be  or", "not to be"])], ["part", "text"])
    (counted,) = phrases._code_counter((1,), None)(iter([batch]))
    assert counted.schema.field("code").type == pa.int32()
    assert sorted(counted["n"].to_pylist()) == [1, 1, 2, 2]


def plain_divergence(rows, least, top):
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang, source].update(terms)
        counts[lang].update(terms)
        docs[lang].update(set(terms))
        sources[lang].add(source)
    for lang, names in sources.items():
        kept = [term for term, n in docs[lang].items() if n >= least]

        def shares(group):
            total = sum(counts[group][term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (counts[group][term] + 1) // total for term in kept}

        of, usual = {name: shares((lang, name)) for name in names}, shares(lang)
        for name, p in of.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode()) for o, q in of.items() if o != name]
            terms = [
                (-((p[t] - usual[t]) ** 2 // usual[t]), t.encode())
                for t in kept if counts[lang, name][t] and p[t] > usual[t]
            ]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                yield from ((lang, name, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1))


@pytest.mark.parametrize("block", [7, 1 << 19])
def test_divergence_matches_plain_sums(spark, rows, block):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = divergence.divergence(docs, top=9, block=block).collect()
    assert sorted(map(tuple, found)) == sorted(plain_divergence(rows, 3, 9))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert phrases.collocations(empty).count() == 0
    assert divergence.divergence(empty).count() == 0
