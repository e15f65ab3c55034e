"""Length-delimited binary token records with checksums and an offset index.

A record file holds one frame per document:

    length of the payload     unsigned 64 bits
    masked CRC of the length  unsigned 32 bits
    payload
    masked CRC of the payload unsigned 32 bits

All numbers are little-endian. A payload starts with a flag byte (1: there is a document id,
2: token ids take four bytes, else two) and the document id in eight bytes; the token ids
follow. A checksum is CRC-32, rotated right by 15 bits plus 0xA282EAD8, so that the checksum
of bytes that hold checksums stays sound.

The index is a Parquet table with the file, the frame's offset and the token count of each
document. A reader can thus shuffle documents and open files at the frames it needs.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from casaflux.llm.common import stored
from casaflux.llm.tokens import END_ID, encoder

HEADER = struct.Struct("<QI")
CHECKSUM = struct.Struct("<I")
PREFIX = struct.Struct("<Bq")
INDEX_SCHEMA = "file string, first_id long, frame long, doc_id long, offset long, n_tokens long"


def masked_crc(data: bytes) -> int:
    """CRC-32 of the data, rotated and shifted."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """The frame of one document."""
    wide = bool(ids.size and ids.max() > 0xFFFF)
    payload = PREFIX.pack((doc_id is not None) + 2 * wide, doc_id or 0) + ids.astype("<u4" if wide else "<u2").tobytes()
    length = struct.pack("<Q", len(payload))
    return length + CHECKSUM.pack(masked_crc(length)) + payload + CHECKSUM.pack(masked_crc(payload))


def read_frame(source: BinaryIO) -> tuple[int | None, np.ndarray] | None:
    """The document id and token ids of the frame at the current position; None at the end."""
    header = source.read(HEADER.size)
    if not header:
        return None
    if len(header) < HEADER.size:
        raise ValueError("a record ends within its header")
    length, crc = HEADER.unpack(header)
    if masked_crc(header[:8]) != crc:
        raise ValueError("the length of a record is damaged")
    payload, end = source.read(length), source.read(CHECKSUM.size)
    if len(payload) < length or len(end) < CHECKSUM.size or CHECKSUM.unpack(end)[0] != masked_crc(payload):
        raise ValueError("the content of a record is damaged")
    flags, doc_id = PREFIX.unpack_from(payload)
    ids = np.frombuffer(payload, "<u4" if flags & 2 else "<u2", offset=PREFIX.size)
    return (doc_id if flags & 1 else None), ids.astype("<u4")


def write_records(docs: DataFrame, folder: str, vocabulary: str) -> DataFrame:
    """Write the token ids of every document to record files in `folder`; return the index.

    Documents are dealt out and sorted by ascending doc_id, nulls first, equal ids by text, so
    the files follow each other in that order. Each task writes one new file and reports it in
    its index rows. Files of lost or repeated tasks are in no index row and are never read.
    A null text counts as empty, and every document ends with token id 0. Other columns are
    not stored. An empty table gives an empty index.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, base = fs.FileSystem.from_uri(f"{folder}/records")
        name, out, offset, first, frames = f"{uuid.uuid4().hex}.rec", None, 0, None, 0
        tokens = encoder(vocabulary)
        end = np.array([END_ID], "<u4")
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            if out is None:
                target.create_dir(base, recursive=True)
                out, first = target.open_output_stream(f"{base}/{name}"), keys[0]
            rows = []
            for key, packed in zip(keys, tokens.encode(texts)):
                ids = np.concatenate([np.frombuffer(packed, "<u4"), end])
                data = frame(key, ids)
                out.write(data)
                rows.append((name, first, frames, key, offset, len(ids)))
                offset += len(data)
                frames += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        if out is not None:
            out.close()

    names = [part.split()[0] for part in INDEX_SCHEMA.split(", ")]
    types = [pa.string(), *[pa.int64()] * 5]
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The offset index of a folder of record files."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record file of the index and return each document's place and checksum.

    `start` counts the ids of all documents before it. Running totals run within each file;
    the totals of whole files are added from one row per file. Damaged frames raise an error.
    """
    files = read_index(spark, folder).groupBy("file").agg(
        F.min("first_id").alias("first_id"), F.sum("n_tokens").alias("in_file"))
    before = Window.orderBy(F.asc_nulls_first("first_id")).rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("base", F.coalesce(F.sum("in_file").over(before), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, base = fs.FileSystem.from_uri(f"{folder}/records")
        for batch in batches:
            for name, start in zip(*(column.to_pylist() for column in batch.columns)):
                rows = []
                with source.open_input_stream(f"{base}/{name}", buffer_size=1 << 20) as stream:
                    while (record := read_frame(stream)) is not None:
                        rows.append((record[0], start, len(record[1]), zlib.crc32(record[1].tobytes())))
                        start += len(record[1])
                        if len(rows) == 10_000:
                            yield _batch(rows)
                            rows = []
                if rows:
                    yield _batch(rows)

    placed = stored(files.select("file", "base"), "record-files")
    spread = placed.repartition(max(1, placed.count()), "file")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names=names)
