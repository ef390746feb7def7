"""The two text grammars on hand-written lines, including malformed ones."""

from __future__ import annotations

import datetime as dt

from cinemetrics import schemas
from cinemetrics.sources import lines

UTC = dt.timezone.utc


def micros_of(ts: dt.datetime) -> int:
    """Epoch microseconds of a collected timestamp (naive, in the local zone)."""
    return round(ts.timestamp() * 1_000_000)


def label(spark, rows, schema=schemas.MOVIE_LINES):
    df = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(rows)], schema)
    return df


def rating_results(spark, texts):
    df = spark.createDataFrame([("f", i + 1, t, dt.datetime(2011, 1, 1, tzinfo=UTC)) for i, t in enumerate(texts)], schemas.RATING_LINES)
    out = lines.label_rating_lines(df).orderBy("line_no").collect()
    return [(r.reason, r.userid, r.movieid, r.rating, r.ts) for r in out]


def test_rating_lines_accepted_forms(spark):
    res = rating_results(
        spark,
        [
            "1::10::5::1000000000",
            "1::20::4.0::1000000060\r",
            "xx2::30::3.5::1000000120",
            "﻿3::40:: 4.5 :: 1000000180 ",
            "4::50::7::-1",
            "5::60::0::1301224615.642",
            "6::70::1e0::1.0000009",
            "7::80::2::-1.5",
        ],
    )
    assert [r[0] for r in res] == [None] * 8
    assert res[0][1:4] == (1, 10, 5.0)
    assert micros_of(res[0][4]) == 1_000_000_000 * 1_000_000
    assert res[2][1:3] == (2, 30)
    assert res[3][3] == 4.5
    # Fractions are kept to the microsecond and truncated, not rounded.
    micros = [micros_of(r[4]) for r in res[5:]]
    assert micros[0] == 1301224615642000
    assert micros[1] == 1000000
    assert micros[2] == -1500000


def test_rating_lines_rejected_forms(spark):
    bad = [
        "",
        "userid::movieid::rating::ts",
        "1::10::3",
        "1::10::3,5::1000000000",
        "1::10::nan::1000000000",
        "1::10::inf::1000000000",
        "1::10::abc::1000000000",
        "1::10::::1000000000",
        "1::10::4.5::",
        "1::10::4.5::12ab",
        "1\t10\t4.5\t1000000000",
        "1,10,4.5,1000000000",
        "1::10::4.5::1000000000::xxxxxxxx",
        "1::10::４.５::1000000000",
        "::10::4.5::1000000000",
        "1:: 10 ::4.5::1000000000",
        "99999999999999999999::10::4.5::1",
        "1::10::4.5::1e20",
    ]
    res = rating_results(spark, bad)
    assert all(r[0] is not None for r in res), res
    assert all(r[1] is None and r[4] is None for r in res)
    reasons = [r[0] for r in res]
    assert reasons[0] == "blank"
    assert reasons[16] == "id_range"
    assert reasons[17] == "epoch_range"


def test_accepted_and_rejected_partition_the_lines(spark):
    texts = ["1::10::5::1", "bad", "", "2::20::4::2", "2::20::4::2"]
    df = spark.createDataFrame([("f", i, t, dt.datetime(2011, 1, 1, tzinfo=UTC)) for i, t in enumerate(texts)], schemas.RATING_LINES)
    accepted, rejected = lines.parse_rating_lines(df)
    assert accepted.count() + rejected.count() == len(texts)
    assert accepted.count() == 3  # repeated lines give repeated rows
    assert sorted(r.line for r in rejected.collect()) == ["", "bad"]


def test_movie_lines(spark):
    texts = [
        "10::Harbor Lights (1994)::Drama|Comedy",
        "20::Nuit (Night) (2001)::Drama\r",
        "30::Orbit (1984) (1999)::Sci-Fi|Drama",
        "40::Café:: Encore (2005)::(no genres listed)",
        "xx50::Prefixed (2000)::Drama",
        "51::Pipes (2000)::Drama||comedy|",
        "52::Spaces  (2000)::Drama",
        "60::No Year::Drama",
        "61::Empty Genres (2000)::",
        "62::Truncated (19",
        "",
    ]
    out = lines.label_movie_lines(label(spark, texts)).orderBy("line_no").collect()
    got = [(r.reason, r.movieid, r.title, r.year, r.genres) for r in out]
    assert got[0] == (None, 10, "Harbor Lights", 1994, ["Drama", "Comedy"])
    assert got[1] == (None, 20, "Nuit (Night)", 2001, ["Drama"])
    assert got[2] == (None, 30, "Orbit (1984)", 1999, ["Sci-Fi", "Drama"])
    assert got[3] == (None, 40, "Café:: Encore", 2005, ["(no genres listed)"])
    assert got[4][1] == 50
    assert got[5][4] == ["Drama", "", "comedy", ""]
    assert got[6][2] == "Spaces "
    assert [g[0] for g in got[7:]] == ["grammar", "grammar", "grammar", "blank"]


def test_numbers_with_a_leftover_line_ending_are_rejected(spark):
    # lines made up for the test
    rows = [("f", i, line, None) for i, line in enumerate(["1::2::5::1000\r", "1::2::5::1000\r\r", "1::2::5\r::1000"])]
    accepted, rejected = lines.parse_rating_lines(spark.createDataFrame(rows, schemas.RATING_LINES))
    assert [r.line_no for r in accepted.collect()] == [0]
    assert sorted(r.line_no for r in rejected.collect()) == [1, 2]
