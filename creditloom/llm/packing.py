"""Pack token lists into training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (JACM 2006). Balancing the number of open sequences
across gap sizes (remaining capacity) means the next piece usually has an exact fit.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from creditloom.llm.frames import columns_except, ship_package
from creditloom.sources.scratch import materialize

# Approximate number of pieces packed per task. Each batch leaves a few sequences partially filled.
PIECES_PER_BATCH = 50_000
PIECE_COLUMNS = ("piece", "start", "length")


def split_into_pieces(
    df: DataFrame, capacity: int, ids_column: str = "ids"
) -> DataFrame:
    """Split token ID lists into pieces of ``capacity`` tokens, with any remainder in the first piece.

    Returns one row per piece, with its slice of ``ids_column``, its zero-based ``piece`` index, its ``start`` in the
    list and its ``length``, replacing any columns with those names. Null and empty lists produce no rows. Token IDs
    may be an array, or binary with four bytes per ID.
    """
    is_binary = df.select(ids_column).schema[0].dataType == BinaryType()
    size_fn, slice_fn, width = (
        (F.octet_length, F.substring, 4) if is_binary else (F.array_size, F.slice, 1)
    )
    n_tokens = F.coalesce(F.floor(size_fn(ids_column) / width), F.lit(0))
    shortfall = F.pmod(-n_tokens, F.lit(capacity))

    def build_piece(end: Column, index: Column) -> Column:
        start = F.greatest(end - capacity, F.lit(0))
        ids = slice_fn(
            ids_column,
            (width * start + 1).cast("int"),
            (width * (end - start)).cast("int"),
        )
        return F.struct(
            index.alias("piece"),
            start.alias("start"),
            (end - start).alias("length"),
            ids.alias(ids_column),
        )

    pieces = F.when(
        n_tokens > 0,
        F.transform(
            F.sequence(capacity - shortfall, n_tokens, F.lit(capacity)), build_piece
        ),
    )
    return df.select(
        *columns_except(df, [*PIECE_COLUMNS, ids_column]), F.inline(pieces)
    )


def pack_sequences(
    pieces: DataFrame, capacity: int, key: Column, length_column: str = "length"
) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and ``offset``. Pieces in a sequence are contiguous from offset 0.

    A hash of ``key`` assigns pieces to batches and breaks ties, so the result is independent of the partitioning as
    long as the key is unique. Duplicate rows are packed separately. A piece whose length is null, below 1 or above
    ``capacity`` cannot be packed and gets nulls. Empty input produces empty output.
    """
    ship_package(pieces.sparkSession)
    row = F.struct(*columns_except(pieces, ["sequence_id", "offset"]))
    lengths = F.col(length_column).cast("long").alias("length")
    hashed_df = materialize(
        pieces.select(F.xxhash64(key).alias("draw"), lengths, row.alias("row")),
        "pieces",
    )
    num_batches = max(1, math.ceil(hashed_df.count() / PIECES_PER_BATCH))
    schema = (
        StructType([hashed_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([("length", "descending"), ("draw", "ascending")])
        seq_ids, offsets = pack_by_sum_of_squares(
            batch["length"].fill_null(0).to_numpy(), capacity
        )
        columns = seq_ids * num_batches + batch["batch"][0].as_py(), offsets
        return pa.table(
            [batch["row"], *(pa.array(col, mask=seq_ids < 0) for col in columns)],
            schema=arrow_schema,
        )

    batched_df = hashed_df.withColumn("batch", F.pmod("draw", F.lit(num_batches)))
    return (
        batched_df.groupBy("batch")
        .applyInArrow(pack_batch, schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_df: DataFrame, ids_column: str = "ids") -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated token IDs and the start ``offsets`` of its pieces."""
    parts = F.array_sort(
        F.collect_list(F.struct("offset", F.col(ids_column).alias("ids")))
    )
    sequences = (
        packed_df.where(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    ids = F.aggregate(
        F.slice("parts.ids", 2, F.size("parts")),
        F.col("parts.ids")[0],
        lambda acc, x: F.concat(acc, x),
    )
    return sequences.select(
        "sequence_id", ids.alias(ids_column), F.col("parts.offset").alias("offsets")
    )


def pack_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily place each piece to minimize the sum of squared open-sequence counts over all gap sizes.

    Ties go to the smaller gap. A new sequence is opened only if none has room: batches are finite, so gaps opened for
    later pieces would be left unfilled. Returns each piece's sequence ID and offset, or -1 if it cannot be packed.
    """
    gap_counts = np.zeros(capacity, np.int64)
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    seq_ids = np.full(len(lengths), -1)
    offsets = np.full(len(lengths), -1)
    num_sequences = 0
    for piece, length in enumerate(lengths.tolist()):
        if not 0 < length <= capacity:
            continue
        gaps = np.flatnonzero(gap_counts[length:]) + length
        if len(gaps):
            # Placing a piece decrements one gap count and, unless the fit is exact, increments another.
            cost_delta = (
                1
                - 2 * gap_counts[gaps]
                + np.where(gaps > length, 1 + 2 * gap_counts[gaps - length], 0)
            )
            gap = gaps[np.argmin(cost_delta)]
            seq_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap = capacity
            seq_id = num_sequences
            num_sequences = num_sequences + 1
        if gap > length:
            sequences_by_gap[gap - length].append(seq_id)
            gap_counts[gap - length] += 1
        seq_ids[piece], offsets[piece] = seq_id, capacity - gap
    return seq_ids, offsets
