"""Written dump files hold the exact documents, and reading them gives the collection back."""

from __future__ import annotations

from conftest import HAND_MOVIES

from cinemetrics.plans import catalog
from cinemetrics.sources import bson_export

FIELDS = ["_id", "movieid", "title", "year", "genres", "ratings", "total_rating"]

# Documents made up for the test: NULLs, long ids, odd texts, a NULL genre and empty lists.
ODD_MOVIES = [
    *HAND_MOVIES,
    ("0123456789abcdef01234567", 2**40, "zero \0 byte, line\nend, é🙂", None, ["a", None, ""], 2**31, -0.5, None),
    ("0123456789ABCDEF01234567", -1, "", 0, [], None, None, (None, None, None, 5, None)),
    ("only an id", 3, None, None, None, None, None, (None, None, None, None, None)),
]


def test_encoding_of_one_document():
    # Written out by hand from the format's definition.
    got = bson_export.encode([("_id", "0" * 23 + "1"), ("n", 7), ("stats", {"count": 7, "mean": None}), ("g", ["x", None])])
    want = [
        b"\x4c\0\0\0",  # 76 bytes in all
        b"\x07_id\0" + b"\0" * 11 + b"\x01",
        b"\x10n\0" + b"\x07\0\0\0",
        b"\x03stats\0" + b"\x14\0\0\0" + b"\x12count\0" + b"\x07" + b"\0" * 7 + b"\0",
        b"\x04g\0" + b"\x11\0\0\0" + b"\x020\0" + b"\x02\0\0\0" + b"x\0" + b"\x0a1\0" + b"\0",
        b"\0",
    ]
    assert got == b"".join(want) and len(got) == 76
