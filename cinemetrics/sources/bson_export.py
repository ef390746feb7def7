"""Write the movie collection as binary dump files that a document store can restore.

Documents are encoded on the executors, one BSON document a row, and written back to back into raw
files.  Every BSON document ends with a zero byte.  So Spark's text writer produces such files as it
is: it gets the documents without that byte and a line separator that puts it back.
"""

from __future__ import annotations

import re
import struct
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics.sources.bson_dump import ARRAY, DOCUMENT, DOUBLE, INT32, INT64, NULL, OBJECT_ID, STRING

# The encoder runs in executor Python workers, which need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DOCUMENTS_PER_FILE = 10_000
LONG_FIELDS = {"count"}  # written as 64-bit numbers even where 32 bits would do

_OBJECT_ID = re.compile("[0-9a-f]{24}")


def _value(name: str, value: object) -> tuple[int, bytes]:
    """The BSON type and payload of one value."""
    if value is None:
        return NULL, b""
    if name == "_id" and _OBJECT_ID.fullmatch(value):
        return OBJECT_ID, bytes.fromhex(value)
    if isinstance(value, str):
        text = value.encode()
        return STRING, struct.pack("<i", len(text) + 1) + text + b"\0"
    if isinstance(value, float):
        return DOUBLE, struct.pack("<d", value)
    if isinstance(value, int):
        short = -(2**31) <= value < 2**31 and name not in LONG_FIELDS
        return (INT32, struct.pack("<i", value)) if short else (INT64, struct.pack("<q", value))
    if isinstance(value, list):
        return ARRAY, encode([(str(i), item) for i, item in enumerate(value)])
    return DOCUMENT, encode((key, item) for key, item in value.items() if item is not None)


def encode(fields) -> bytes:
    """One BSON document of (name, value) fields, in their order."""
    body = b""
    for name, value in fields:
        kind, payload = _value(name, value)
        body += bytes([kind]) + name.encode() + b"\0" + payload
    return struct.pack("<i", len(body) + 5) + body + b"\0"


def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        documents = [encode((name, value) for name, value in row.items() if value is not None) for row in rows]
        yield pa.record_batch([batch["_id"], pa.array(documents, pa.binary())], ["_id", "document"])


def encoded_documents(collection: DataFrame) -> DataFrame:
    """(_id, document): each row of ``collection`` as a BSON document.

    Fields keep the order of the columns, and NULL fields are left out; a NULL inside a list stays.
    An ``_id`` of 24 lower-case hex digits is written as an ObjectId, any other as a string.
    """
    return collection.mapInArrow(_encode_batches, "_id string, document binary")


def write_dump(documents: DataFrame, folder: str, per_file: int = DOCUMENTS_PER_FILE) -> None:
    """Write the column ``document`` into files in ``folder``: whole documents without separators."""
    but_last = F.expr("CAST(substring(document, 1, length(document) - 1) AS STRING)")
    documents.select(but_last.alias("value")).write.option("lineSep", "\0").option("maxRecordsPerFile", per_file).text(folder)


def read_dump(spark: SparkSession, folder: str) -> DataFrame:
    """The dump files in ``folder`` as rows (path, length, content)."""
    return spark.read.format("binaryFile").load(folder).select("path", "length", "content")
