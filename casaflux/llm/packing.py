"""Pack token sequences into as few fixed-size rows as possible, with certified counts."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from casaflux.llm.common import map_batches, stored
from casaflux.llm.tokens import END_ID, REMEMBERED, encoder

PIECES = "doc_id long, copy long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long, open boolean"


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, remembered: int = REMEMBERED) -> DataFrame:
    """Each document's pieces of at most `capacity` tokens, with the end id counted.

    Only longer documents are cut. Their first piece takes what is over, so that all others
    are full. A null text counts as empty. `copy` tells rows with the same doc_id apart.
    """

    def start():
        tokens = encoder(vocabulary, remembered)
        end = np.array([END_ID], "<u4").tobytes()

        def pieces(batch: dict[str, list]) -> dict:
            rows = []
            for doc_id, copy, packed in zip(batch["doc_id"], batch["copy"], tokens.encode(batch["text"])):
                ids = memoryview(packed + end)
                total, at, piece = len(ids) // 4, 0, 0
                while at < total:
                    length = (total - 1) % capacity + 1 if at == 0 else capacity
                    rows.append((doc_id, copy, piece, at, length, zlib.crc32(ids[4 * at: 4 * (at + length)])))
                    at, piece = at + length, piece + 1
            return dict(zip(("doc_id", "copy", "piece", "start", "length", "ids_crc32"), zip(*rows)))

        return pieces

    return map_batches(docs.select("doc_id", F.monotonically_increasing_id().alias("copy"), "text"), PIECES, start)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below.

    Each dual-feasible function u_k (k = 1, 2, …) and f_t (thresholds t up to half a bin) maps
    lengths so that whatever fits into one bin still fits; the mapped total, rounded up, is
    therefore a bound. The largest one counts.
    """
    if not len(lengths):
        return 0
    sizes, counts = np.unique(lengths, return_counts=True)
    best = -(-int((sizes * counts).sum()) // capacity)
    for t in np.unique(np.minimum(sizes, capacity - sizes)):
        if 0 < t <= capacity // 2:
            mapped = np.where(sizes > capacity - t, capacity, np.where(sizes < t, 0, sizes))
            best = max(best, -(-int((mapped * counts).sum()) // capacity))
    for k in range(1, 20):
        scaled = (k + 1) * sizes
        mapped = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        best = max(best, -(-int((mapped * counts).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Bin and offset of each length, given longest first, and each bin's free space.

    Bins are kept by free space. One bit per free space in use finds the tightest bin at once.
    """
    by_space: dict[int, list[int]] = {}
    spaces, free, bins, offsets = 0, [], [], []
    for length in lengths:
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            same = by_space[space]
            place = same.pop()
            if not same:
                spaces ^= 1 << space
        else:
            space, place = capacity, len(free)
            free.append(capacity)
        bins.append(place)
        offsets.append(capacity - space)
        free[place] = left = space - length
        if left:
            by_space.setdefault(left, []).append(place)
            spaces |= 1 << left
    return bins, offsets, free


def group_packer(capacity: int, turn: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The function that packs one group in one round and marks the pieces to hand on."""

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        group = int(rows["group"].iloc[0])
        rows = rows.sort_values(["length", "doc_id", "piece", "copy"], ascending=[False, True, True, True])
        lengths = rows["length"].to_numpy()
        bins, offsets, free = best_fit_decreasing(lengths.tolist(), capacity)
        spare, at = np.array(free), np.array(bins)
        if last:
            hand_on = np.zeros(len(free), bool)
        elif len(free) == lower_bound(lengths, capacity):
            hand_on = np.arange(len(free)) == spare.argmax()
        else:
            hand_on = spare > 0
        return rows.drop(columns="group").assign(
            sequence_id=(turn << 48) + (group << 24) + at, offset=offsets, open=hand_on[at])

    return pack_group


def pack(pieces: DataFrame, capacity: int, group_rows: int = 8192) -> DataFrame:
    """Give each piece a sequence and an offset in it.

    Pieces are dealt into groups of about `group_rows` by a hash, and each group is packed by
    best-fit decreasing. A group whose bin count equals its lower bound is certified and only
    hands on its emptiest bin. A group with a gap hands on every bin that isn't full. The
    documents handed on are exchanged among groups and packed again, until one group held
    them all or a round saved no sequence. `pieces` is read more than once: pass a stored table.
    """
    done, waiting, before, turn = None, pieces.withColumn("open", F.lit(True)), None, 0
    while True:
        groups = max(1, -(-waiting.count() // group_rows))
        group = F.pmod(F.xxhash64(F.lit(turn), "doc_id", "piece", "copy"), F.lit(groups))
        packed = stored(waiting.drop("sequence_id", "offset", "open").withColumn("group", group)
                        .groupBy("group").applyInPandas(group_packer(capacity, turn, groups == 1), PACKED), "packing")
        used = packed.agg(F.count_distinct("sequence_id"), F.count_distinct(F.when(F.col("open"), F.col("sequence_id")))).first()
        last = groups == 1 or before is not None and used[0] >= before
        kept = packed if last else packed.where(~F.col("open"))
        done = kept if done is None else done.unionByName(kept)
        if last:
            return done.drop("copy", "open")
        waiting, before, turn = packed.where("open"), used[1], turn + 1


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048,
                   remembered: int = REMEMBERED) -> DataFrame:
    """Encode and pack all documents into sequences of at most `capacity` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    Only doc_id and text are read. Repeated rows are packed once each, null ids too, and an
    empty table gives an empty result. `remembered` bounds the words whose ids each worker keeps.
    """
    return pack(stored(token_pieces(docs, vocabulary, capacity, remembered), "pieces"), capacity)
