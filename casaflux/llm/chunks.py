"""Document fingerprints from content-defined chunks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F


#: A fixed random number for each byte value.
GEAR = np.random.default_rng(20260901).integers(0, 2 ** 32, 256, dtype=np.uint32)
SHORTEST, NORMAL, LONGEST = 24, 64, 256
#: A place is a boundary if these bits of its hash are zero: more bits before the normal length than after it.
STRICT, LOOSE = np.uint32(0xFE000000), np.uint32(0xF8000000)


def boundaries(data: bytes) -> list[int]:
    """Chunk ends. A place's gear hash depends on the 32 bytes up to it, whatever stands before."""
    hashes = GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8, 16):
        hashes[width:] += hashes[:-width] << np.uint32(width)
    loose = np.flatnonzero((hashes & LOOSE) == 0)
    strict = loose[(hashes[loose] & STRICT) == 0]
    loose, strict = [*(loose + 1).tolist(), 1 << 62], [*(strict + 1).tolist(), 1 << 62]
    ends, at, i, j = [], 0, 0, 0
    while len(data) - at > SHORTEST:
        while strict[i] < at + SHORTEST:
            i += 1
        end = strict[i]
        if end > at + NORMAL:
            while loose[j] < at + NORMAL:
                j += 1
            end = min(loose[j], at + LONGEST)
        if end >= len(data):
            break
        ends.append(end)
        at = end
    if at < len(data):
        ends.append(len(data))
    return ends


def chunk_weights(text: str) -> dict[str, int]:
    """Digest and total length in bytes of each distinct chunk."""
    data, start, weights = text.encode("utf-8", "surrogatepass"), 0, {}
    for end in boundaries(data):
        digest = hashlib.blake2b(data[start:end], digest_size=6).hexdigest()
        weights[digest] = weights.get(digest, 0) + end - start
        start = end
    return weights


def fingerprint(weights: dict[str, int]) -> str:
    """The chunks as text: twelve hexadecimal digits and the length of each, in order of digest."""
    return " ".join(f"{digest}{weight:x}" for digest, weight in sorted(weights.items()))


def containment(a: dict[str, int], b: dict[str, int]) -> float:
    """The share of the smaller text's bytes that lie in chunks of both.

    Two empty texts hold each other whole; an empty one and another have nothing in common.
    """
    smaller = min(sum(a.values()), sum(b.values()))
    return sum(min(a[digest], b[digest]) for digest in a.keys() & b.keys()) / smaller if smaller else float(a == b)


def with_next(docs: DataFrame, block_ids: int = 8192, most_blocks: int = 100_000) -> DataFrame:
    """Documents in sorted runs in which each one's follower by doc_id comes right after it.

    Runs hold the ids of one block of `block_ids` numbers, or of more if there would be over
    `most_blocks` blocks. The first document of the next block that isn't empty is added to
    the end of each run, marked as `borrowed`; the first block follows the last. One small row
    per block is ordered as a whole and sent to all tasks. Equal ids are ordered by text, and
    null ids come first.
    """
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    block_ids = max(block_ids, -(-((high or 0) - (low or 0) + 1) // most_blocks))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    block = F.coalesce(F.floor(F.col("doc_id") / block_ids), F.lit(-(1 << 62)))
    rows = rows.withColumn("block", block)
    firsts = docs.select("doc_id", block.alias("own")).groupBy("own").agg(F.min("doc_id").alias("first_id"))
    in_order = Window.orderBy("own")
    wrapped = F.coalesce(F.lag("own").over(in_order), F.max("own").over(Window.partitionBy()))
    firsts = firsts.withColumn("lender_to", wrapped)
    borrowed = (rows.join(F.broadcast(firsts), (F.col("block") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
                .select("doc_id", "text", F.col("lender_to").alias("block"), F.lit(True).alias("borrowed")))
    return (rows.withColumn("borrowed", F.lit(False)).unionByName(borrowed)
            .repartition("block").sortWithinPartitions("block", "borrowed", "doc_id", "text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and its edited text, and compare.

    In the edited text the last quarter of the characters gives way to as many from the start
    of the next document by doc_id, or to all it has. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (likeness to the edited and to
    the next text). A null text counts as empty. Repeated rows follow each other; a single
    document follows itself. Other columns are ignored.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    names = [part.split()[0] for part in schema.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def compare(doc_id: int | None, text: str, weights: dict, after: str, after_weights: dict) -> tuple:
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        changed = chunk_weights(edited)
        return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                fingerprint(weights), fingerprint(changed), containment(weights, changed), containment(weights, after_weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, served = None, None
        for batch in batches:
            out = []
            for doc_id, text, block, borrowed in zip(*(column.to_pylist() for column in batch.columns)):
                if borrowed and served == block:
                    continue
                weights = chunk_weights(text)
                if held:
                    out.append(compare(*held, text, weights))
                held, served = (None, block) if borrowed else ((doc_id, text, weights), None)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    return with_next(docs).select("doc_id", "text", "block", "borrowed").mapInArrow(run, schema)
