"""Raw text files read as line tables, in batch and as a stream."""

from __future__ import annotations

import os
import tempfile

from cinemetrics.sources import lines
from cinemetrics.sources.text_files import landed_text_lines, read_text_lines
from cinemetrics.streaming import ingest


def write_files(folder):
    # Made-up feed files: CRLF endings with a byte-order mark, no final newline, a blank line.
    with open(os.path.join(folder, "a.dat"), "wb") as f:
        f.write("﻿1::10::5::1000000000\r\n2::20::4.5::1000000060\r\n".encode())
    with open(os.path.join(folder, "b.dat"), "wb") as f:
        f.write(b"3::30::4::1000000120\n\nbad line\n4::40::3::1000000180")


def test_batch_lines_keep_numbers(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    write_files(folder)
    got = sorted((os.path.basename(r.path), r.line_no, r.line) for r in read_text_lines(spark, folder).collect())
    assert got == [
        ("a.dat", 1, "﻿1::10::5::1000000000\r"),
        ("a.dat", 2, "2::20::4.5::1000000060\r"),
        ("b.dat", 1, "3::30::4::1000000120"),
        ("b.dat", 2, ""),
        ("b.dat", 3, "bad line"),
        ("b.dat", 4, "4::40::3::1000000180"),
    ]
    accepted, rejected = lines.parse_rating_lines(read_text_lines(spark, folder))
    assert sorted(r.userid for r in accepted.collect()) == [1, 2, 3, 4]
    assert sorted(r.reason for r in rejected.collect()) == ["blank", "grammar"]


def test_streamed_text_files(spark):
    root = tempfile.mkdtemp(prefix="text-stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    write_files(landing)
    stream = landed_text_lines(spark, landing, max_files_per_trigger=1)
    query = ingest.start_ingest(stream, f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    assert ingest.ingested_ratings(spark, f"{root}/out").count() == 4
    report = {os.path.basename(r.path): (r.lines, r.accepted, r.rejected) for r in ingest.lateness_by_file(spark, f"{root}/out").collect()}
    assert report == {"a.dat": (2, 2, 0), "b.dat": (4, 2, 2)}


def test_loader_from_text_files(spark):
    from cinemetrics.plans.loading import load_text_files

    root = tempfile.mkdtemp(prefix="text-load-")
    movies_dir, ratings_dir = os.path.join(root, "movies"), os.path.join(root, "ratings")
    os.makedirs(movies_dir)
    os.makedirs(ratings_dir)
    # Made-up catalogue lines; movie 99 is rated but not catalogued.
    with open(os.path.join(movies_dir, "movies.dat"), "w") as f:
        f.write("10::Harbor Lights (1994)::Drama|Comedy\n20::Nuit (Night) (2001)::Drama\n60::No Year::Drama\n")
    with open(os.path.join(ratings_dir, "ratings.dat"), "w") as f:
        f.write("1::10::5::1000000000\n2::10::4::1000000001\n2::99::3::1000000002\n")
    loaded = {r.movieid: (r.ratings, r.total_rating) for r in load_text_files(spark, movies_dir, ratings_dir).collect()}
    assert loaded == {10: (2, 9.0), 20: (None, None)}


def test_large_file_is_numbered_across_its_splits(spark, tmp_path):
    text = "".join(f"line {i}{' é' * (i % 7)}{chr(13) if i % 3 else ''}\n" for i in range(5000)) + "\n\nno newline at the end"
    (tmp_path / "large.dat").write_bytes(text.encode())
    (tmp_path / "small.dat").write_bytes("\ufeffa\n\nb\n".encode())
    (tmp_path / "empty.dat").write_bytes(b"")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        df = read_text_lines(spark, str(tmp_path))
        found = {(r.path.rsplit("/", 1)[1], r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    want = {("large.dat", i): line for i, line in enumerate(text.split("\n"), 1)}
    assert found == want | {("small.dat", 1): "\ufeffa", ("small.dat", 2): "", ("small.dat", 3): "b"}
