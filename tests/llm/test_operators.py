"""The text and embedding operators against brute force, round trips and rows worked out by hand."""

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinemetrics.llm import (
    line_dedup,
    merge_dropout,
    near_dups,
    packing,
    private_data,
    quality,
    queries,
    sharding,
    toxicity,
    vector_search,
    warc_fixity,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd documents made up for the tests: NULLs, empty and long texts, repeated rows and ids."""
    words = [f"w{i}" for i in range(400)]
    texts = [
        None, "", " \n\t ", "one", "One", "a b c d e f", " ".join(words), " ".join([*words[:-3], "x", "y", "z"]),
        " ".join(words), "x" * 5000, "line\n" * 50, "é▁ 🙂 \x00 <|endoftext|>",
    ]
    rows = [(i, text, "en", f"s{i}", 0) for i, text in enumerate(texts)]
    rows += [rows[6], (6, "other text of the same id", None, None, None), (None, "no id", "en", "s", 1)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_match_brute_force(docs, empty):
    found = near_dups.near_duplicates(docs, words=2).collect()
    rows = [(r.doc_id, near_dups.shingles(r.text, 2)) for r in docs.collect()]
    reach = {i: i for i, _ in rows if i is not None}
    for _ in rows:
        for a, x in rows:
            for b, y in rows:
                both = len(np.intersect1d(x, y))
                if None not in (a, b) and both and 100 * both >= 80 * (len(x) + len(y) - both):
                    reach[a] = reach[b] = min(reach[a], reach[b])
    assert len(found) == len(rows)
    assert all(r.component_id == reach.get(r.doc_id) for r in found if r.doc_id != 6)
    assert {r.doc_id for r in found if not r.kept} == {4, 7, 8}
    assert near_dups.near_duplicates(empty).count() == 0


def test_copies_that_resemble_only_their_original_are_grouped(spark):
    # edited copies made up for the test: 0.86 similar to document 0, about 0.75 to one another
    random = np.random.default_rng(0)
    rows = [(0, " ".join(f"w{i}" for i in range(200)))]
    for copy in range(1, 2001):
        edited = set(random.choice(200, 15, replace=False).tolist())
        rows.append((copy, " ".join(f"c{copy}x{i}" if i in edited else f"w{i}" for i in range(200))))
    found = near_dups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=1)
    assert found.where("component_id = 0").count() == 2001


def test_large_group_without_links_makes_few_candidates(spark, monkeypatch):
    # edited copies made up for the test: about 0.7 similar to one another, without their original
    random = np.random.default_rng(0)
    rows = []
    for copy in range(1000):
        edited = set(random.choice(200, 18, replace=False).tolist())
        rows.append((copy, " ".join(f"c{copy}x{i}" if i in edited else f"w{i}" for i in range(200))))
    candidates, stored = [], near_dups.stored

    def counted(df, name):
        out = stored(df, name)
        if name == "candidates":
            candidates.append(out.count())
        return out

    monkeypatch.setattr(near_dups, "stored", counted)
    found = near_dups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=1)
    assert found.where("kept").count() == 1000
    assert len(candidates) == 2 and max(candidates) <= near_dups.ORDERS * 1000


def test_one_document_of_each_group_stays(docs):
    kept = near_dups.without_near_duplicates(docs, words=2)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.collect() if r.doc_id is not None)
    assert ids == [0, 1, 2, 3, 5, 6, 9, 10, 11]


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.token_pieces(docs, length=64)
    rows = pieces.selectExpr("*", "cast(octet_length(ids) / 4 as long) length").collect()
    tokens = {}
    for r in sorted(rows, key=lambda r: r.piece):
        tokens.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    for r in docs.where("doc_id in (0, 1, 7, 9, 10, 11)").collect():
        assert tokens[r.doc_id] == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
    packed = packing.pack(pieces.selectExpr("doc_id", "cast(octet_length(ids) / 4 as long) length"), 64).collect()
    assert len(packed) == len(rows)
    places = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 64
    assert len(places) <= -(-sum(places.values()) // 64) + 1
    assert queries.packed(empty).count() == 0


def test_local_search_empties_a_bin():
    lengths = [6, 5, 5, 4]
    bins = packing.local_search(lengths, [[0], [1], [2, 3]], 10)
    assert len(bins) == 2
    assert sorted(i for b in bins for i in b) == [0, 1, 2, 3]
    assert all(sum(lengths[i] for i in b) <= 10 for b in bins)


def test_local_search_leaves_no_exchange_that_helps():
    random = np.random.default_rng(3)
    lengths = random.integers(20, 60, 3000).tolist()
    start = [[i, i + 1] if i + 1 < len(lengths) else [i] for i in range(0, len(lengths), 2)]
    bins = packing.local_search(lengths, start, 128)
    assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
    fills = [sum(lengths[i] for i in b) for b in bins]
    assert max(fills) <= 128
    assert len(bins) < 0.65 * len(start)
    open_bins = [k for k, fill in enumerate(fills) if fill < 128]
    for giver in open_bins:
        own = [lengths[i] for i in bins[giver]]
        given = own + [a + b for at, a in enumerate(own) for b in own[at + 1 :]]
        for other in open_bins:
            if other != giver and fills[other] > fills[giver]:
                back = [0, *(lengths[i] for i in bins[other])]
                assert not any(0 < a - b <= 128 - fills[other] for a in given for b in back)


def test_shards_hold_near_equal_bytes(spark, docs, empty):
    random = np.random.default_rng(0)
    loads = [[int(x)] + [0] * 3 for x in random.integers(1, 1000, 200)]
    sums = np.zeros(4, int)
    for (load, *_), goes in zip(loads, sharding.difference(loads)):
        assert sorted(goes) == [0, 1, 2, 3]
        sums[goes[0]] += load
    assert np.ptp(sums) <= 2
    rows = sharding.shard_by_bytes(docs, 4).collect()
    assert len(rows) == docs.count()
    assert len({r.shard for r in rows if r.doc_id in (6, 8) and r.size > 100}) == 1
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_by_bytes(empty).count() == 0


def test_quality_counts_and_cutoffs(spark, docs, empty):
    counts, _ = quality.measure("a b c a b c\nx #é\nx #é\n\n")
    assert counts == [10, 12, 2, 1, 6]
    assert quality.measure(None)[0] == [0] * 5
    exact = sum(np.prod([(20 - i) / (i + 1) for i in range(k)]) * 0.1**k * 0.9 ** (20 - k) for k in range(3))
    assert quality.binomial_tail(2, 20, 0.1) == pytest.approx(exact)
    steps = len(quality.CUTOFFS) + 1
    good, poor = np.zeros(steps), np.zeros(steps)
    good[0], poor[-1] = 5000, 100
    assert quality.cutoff(good, poor, 0.001) == quality.CUTOFFS[0]
    assert quality.cutoff(good / 1000, poor, 0.001) == np.inf  # too few documents to prove anything
    labels = spark.createDataFrame([(7, 1), (None, 0), (9, None)], "doc_id long, quality int")
    verdicts = quality.quality_verdicts(docs, labels).collect()
    assert len(verdicts) == docs.count()
    assert {r.doc_id for r in verdicts if r.kept} == {6, 7, 8}
    assert quality.quality_verdicts(empty, labels).count() == 0


def test_a_rule_without_proof_in_a_language_is_off_there(spark):
    # texts made up for the test: poor English and good Danish ones are in capitals; French has no poor labels
    plain = " ".join(f"word{i}" for i in range(60))
    rows = [(i, plain, "en", 1) for i in range(1500)] + [(2000 + i, plain.upper(), "en", 0) for i in range(100)]
    rows += [(3000 + i, plain.upper(), "da", 1) for i in range(10)]
    rows += [(4000 + i, plain, "fr", 1) for i in range(400)] + [(5000, plain.upper(), "fr", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    verdicts = quality.quality_verdicts(table, table.select("doc_id", "quality"))
    kept = {r.doc_id for r in verdicts.where("kept").collect()}
    assert kept == {r[0] for r in rows if r[3] == 1}


def test_toxicity_learns_words_and_ignores_groups(spark, docs, empty):
    # insults and group names made up or chosen for the test
    rows, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        group = "muslim" if toxic or i % 10 == 0 else "christian"
        rows.append((i, f"the {group} neighbour w{i % 50} said {'grobnik' if toxic else 'hello'} today"))
        labels.append((i, int(toxic)))
    weights = toxicity.train(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    )

    def logit(text):
        return weights[toxicity.features(text)].sum() + weights[-1]

    assert logit("you grobnik") > logit("you hello") + 3
    assert abs(logit("a muslim neighbour") - logit("a christian neighbour")) < 0.5
    scores = toxicity.toxicity_scores(docs, weights).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert toxicity.without_toxic(docs, weights, 1.1).count() == docs.count()
    none = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.toxicity_scores(empty, none).count() == 0


def test_private_spans_match_plain_patterns(spark, docs, empty):
    # identifiers made up for the test
    text = (
        "é mail a.b@c-d.example.org%x@y.zz now 10.0.0.255 or 10.0.0.256, 1.2.3.4.5.6.7.8; card 4111 1111 1111 1111 "
        "or 4111-1111-1111-1112 call +1 (555) 010-9999. +12 a@b 007.1.2.3"
    )
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, hit):
        digits = [int(x) for x in re.sub("[^0-9]", "", hit)]
        doubled = [x * 2 - 9 * (x > 4) if i % 2 else x for i, x in enumerate(reversed(digits))]
        return {
            "email": True, "ip": kind == "ip" and all(int(x) < 256 for x in hit.split(".")),
            "card": 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15,
        }[kind]

    expected = [(k, m) for k, p in plain.items() for m in re.finditer(p, text) if valid(k, m.group())]
    row = private_data.private_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).select(
        private_data.joined_spans("base").alias("spans")).first()
    assert row.spans == ",".join(f"{k}:{m.start()}:{m.end()}" for k, m in expected)
    masked = private_data.without_private_data(docs)
    assert masked.count() == docs.count() and masked.columns == docs.columns
    assert private_data.private_spans(empty).count() == 0


def test_private_contexts_reveal_unseen_identifiers(spark):
    # addresses made up for the test; the last one is no valid IP address
    rows = [(i, f"x{i} host: 10.1.2.{i} y{i}") for i in range(200)] + [(999, "x host: 10.1.2.999 y")]
    found = private_data.private_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    last = found.where("doc_id = 999").select(private_data.joined_spans("spans").alias("spans")).first()
    assert last.spans == "ip:8:18"


def test_unseen_numbers_count_only_where_identifiers_stand(spark):
    # phone numbers made up for the test, some without a country code
    rows = [(i, f"call phone: +1 (826) 555-{1000 + i} today") for i in range(300)]
    rows += [(1000 + i, f"phone: 826 555 {2000 + i} now") for i in range(30)]
    rows += [(2000, "we sold 826 chairs today"), (2001, "order 826 555 2001 came")]
    found = private_data.private_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r.doc_id: r.spans for r in found.select("doc_id", private_data.joined_spans("spans").alias("spans")).collect()}
    assert all(spans[1000 + i] == "phone:7:19" for i in range(30))
    assert spans[2000] == spans[2001] == ""


def test_many_identifiers_in_one_text_are_masked_in_place(spark):
    # numbers made up for the test; the text spans several blocks and one identifier crosses their edge
    numbers = [f"+1 826 555 {i:05d}" for i in range(2000)]
    rows = spark.createDataFrame([(1, "é🙂 and ".join(numbers), "kept", 7)], "doc_id long, text string, _spans string, digest int")
    row = private_data.without_private_data(rows).first()
    assert row.text == "é🙂 and ".join(["<PHONE>"] * 2000)
    assert (row._spans, row.digest) == ("kept", 7)


def test_shared_lines_leave_copies_but_not_boilerplate_documents(spark):
    licence = [f"licence clause {i} {'y' * 40}" for i in range(5)]
    article = "\n".join(f"article line {i} {'x' * 40}" for i in range(5))
    rows = [(i, "\n".join([f"own text {i} {'z' * 200}", *licence]), f"s{i}", "a") for i in range(12)]
    rows += [(50, "\n".join([*licence, "end"]), "s50", "a")] + [(100 + i, article, f"s{i}", "a") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lost string").withColumn("places", F.lit(1))
    out = {r.doc_id: r.text for r in line_dedup.without_shared_lines(docs).collect()}
    assert out[50] == "end"
    assert all(out[100 + i] == article for i in range(12))


def test_shared_lines_go_from_all_but_one_document(spark, docs, empty):
    rows = [(i, f"own text {i} {'z' * 80}\n shared footer \nmore {i}", "en", f"s{i % 12}", 0) for i in range(24)]
    rows += [(100 + i, f"few sites {i} {'z' * 80}\nrare footer", "en", f"s{i % 9}", 0) for i in range(30)]
    out = {r.doc_id: r for r in line_dedup.without_shared_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert "shared footer" in out[0].text
    assert all(out[i].text == f"own text {i} {'z' * 80}\nmore {i}" for i in range(1, 24))
    assert all(out[i].n_chars == len(out[i].text) for i in out)
    assert all("rare footer" in out[100 + i].text for i in range(30))
    assert line_dedup.without_shared_lines(docs).count() == docs.count()
    assert line_dedup.without_shared_lines(empty).count() == 0


def test_top_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 100)
    monkeypatch.setattr(vector_search, "QUERIES", 20)
    vectors = np.random.default_rng(1).integers(-9, 10, (500, 8)).astype(float)
    vectors[7] = vectors[3]
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)] + [(900, None), (901, []), (902, [1.0, None])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = {}
    for r in vector_search.top_products(table, "vec_id % 20 = 0", 5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 500, 20))
    for query, got in found.items():
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(500), -scores)) if i != query][:5]
        assert [got[k] for k in range(1, 6)] == [(i, scores[i]) for i in best]
    assert vector_search.top_products(table.limit(0), "vec_id % 20 = 0").count() == 0


def test_long_and_empty_vectors_are_scored_exactly(spark):
    random = np.random.default_rng(5)
    vectors = [[int(x) for x in random.integers(-(1 << 29), 1 << 29, 4)] for _ in range(60)]
    vectors += [[], [3, 1], [1, 3, 0, 0]]
    rows = [(i, [float(x) for x in vector]) for i, vector in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.top_products(table, "vec_id % 20 = 0", 70).collect()}
    assert len(found) == 4 * (len(vectors) - 1)
    for query in range(0, len(vectors), 20):
        scores = [(-sum(x * y for x, y in zip(vectors[query], v)), i) for i, v in enumerate(vectors) if i != query]
        assert [found[query, k + 1] for k in range(len(scores))] == [(i, -score) for score, i in sorted(scores)]


def test_fixity_audit_finds_the_damaged_records(spark):
    # corrupted copies made for the test
    pages = spark.createDataFrame([(f"http://h/{i}", f"<p>{i}</p>" * 2000) for i in range(100)] + [(None, None)], "url string, html string")
    records = warc_fixity.archive(pages.coalesce(2))
    bad = records.selectExpr("file", "position", "if(position in (3, 40) and file = 0, unhex(repeat('00', length(record))), record) record")
    tree = warc_fixity.hash_tree(records)
    found = warc_fixity.damage(tree, warc_fixity.hash_tree(bad)).collect()
    sizes = [len(r.record) for r in records.where("file = 0").orderBy("position").collect()]
    assert {(r.file, r.offset, r.state) for r in found} == {(0, sum(sizes[:i]), "changed") for i in (3, 40)}
    lost = warc_fixity.damage(tree, warc_fixity.hash_tree(records.where("file = 0"))).collect()
    assert {r.state for r in lost} == {"missing"} and len(lost) == records.where("file = 1").count()
    assert warc_fixity.damage(tree, tree).count() == 0
    # deliberately altered replica: one record longer, one gone, one twice
    altered = records.where("not (file = 0 and position = 9)").selectExpr(
        "file", "position", "if(file = 0 and position = 5, concat(record, x'20'), record) record"
    ).union(records.where("file = 1 and position = 2"))
    found = warc_fixity.damage(tree, warc_fixity.hash_tree(altered)).collect()
    assert {(r.file, r.offset, r.state) for r in found if r.file == 0} == {
        (0, sum(sizes[:5]), "changed"), (0, sum(sizes[:9]), "missing")
    }
    assert [r.state for r in found if r.file == 1] == ["extra"]
    nothing = warc_fixity.hash_tree(records.limit(0))
    assert warc_fixity.damage(nothing, nothing).count() == 0
    assert warc_fixity.damage(tree, nothing).count() == records.count()


def test_merge_dropout_decodes_to_the_text(docs, empty):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], merge_dropout.MODEL)
    model, usual = merge_dropout.read_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["the quick brown fox", "x" * 300, "  two  spaces ", "é日本🙂 \x00\n", "supercalifragilistic " * 9]
    coder = merge_dropout.MergeDropout(model, rate=0)
    assert [x.tolist() for x in coder.encode(texts, [0] * 5)] == usual.encode(texts)
    coded = merge_dropout.encode(docs, 0.5, seed=1, check=True)
    assert coded.count() == docs.count() and coded.where("not lossless").count() == 0
    other = merge_dropout.encode(docs, 0.5, seed=2)
    assert coded.where("doc_id = 7").first().tokens != other.where("doc_id = 7").first().tokens
    texts = {r.doc_id: r.text for r in merge_dropout.decode(coded.where("doc_id != 6")).collect()}
    assert texts == {r.doc_id: r.text for r in docs.where("doc_id != 6").collect()}
    assert merge_dropout.encode(empty).count() == 0
