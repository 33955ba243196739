"""Size-balanced sharding that keeps groups together, using longest-processing-time scheduling (Graham, 1969).

Groups are assigned, largest first, to the least-loaded shard. Groups of equal size are interchangeable, so the
scheduler only needs a histogram of group sizes. A corpus of ``n`` bytes has fewer than ``sqrt(2 n)`` distinct sizes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.frames import columns_except
from creditloom.operators.ordering import OrderedSlices
from creditloom.sources.parquet import create_small_df


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, group: Column, order: Column
) -> DataFrame:
    """Add or replace each row's zero-based ``shard`` and its contiguous, zero-based ``slot`` within that shard.

    Rows with the same ``group`` (including null) share a shard and get adjacent slots, sorted by ``order``. Load ties
    go to the lowest shard ID, and groups of equal size fill the shard quotas in group key order. Shard loads differ by
    at most the largest group size. A null or negative size counts as 0, and every group counts as at least 1.
    Duplicate rows get separate slots, and empty input produces empty output.

    The rows are shuffled, so drop unneeded large columns first. There is no limit on group or shard size.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = df.select(
        F.struct(group.alias("value")).alias("group"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        order.alias("order"),
        F.struct(*columns_except(df, ["shard", "slot"])).alias("row"),
    )
    group_sizes = keyed.groupBy("group").agg(
        F.greatest(F.sum("size"), F.lit(1)).alias("size")
    )
    groups = OrderedSlices.by(group_sizes, ["size"], ["group"])
    histogram = (
        groups.sliced.groupBy("size")
        .count()
        .toArrow()
        .sort_by([("size", "descending")])
    )
    quotas = allocate_groups(
        zip(histogram["size"].to_pylist(), histogram["count"].to_pylist()), num_shards
    )
    quotas_df = create_small_df(
        df.sparkSession,
        (
            (size, list(quota), list(accumulate(quota.values())))
            for size, quota in quotas
        ),
        "size long, shards array<int>, last_places array<long>",
    )
    shard = F.get(
        "shards",
        F.size(F.filter("last_places", lambda last_rank: last_rank < F.col("place"))),
    )
    assignments = (
        groups.running_totals(place=F.lit(1))
        .rows.join(quotas_df, "size")
        .select("group", shard.alias("shard"))
    )
    slots = OrderedSlices.by(
        keyed.join(assignments, "group"), ["shard"], ["group", "order"]
    ).running_totals(place=F.lit(1))
    return slots.rows.select("row.*", "shard", (F.col("place") - 1).alias("slot"))


def allocate_groups(
    histogram: Iterable[tuple[int, int]], num_shards: int
) -> Iterator[tuple[int, Counter[int]]]:
    """Yield each size with its group count per shard, given ``(size, count)`` pairs in descending size order.

    Shards within one group size of the minimum load are filled round-robin until they reach the next shard's load, so
    those rounds are applied in bulk. The result is the same as assigning the groups one at a time.
    """
    heap = [(0, shard) for shard in range(num_shards)]
    for size, remaining in histogram:
        quota = Counter()
        while remaining:
            least_loaded = [heappop(heap)]
            while (
                heap
                and len(least_loaded) < remaining
                and heap[0] < (least_loaded[0][0] + size, least_loaded[0][1])
            ):
                least_loaded.append(heappop(heap))
            rounds = remaining // len(least_loaded)
            if heap:
                rounds = min(rounds, max(1, (heap[0][0] - least_loaded[-1][0]) // size))
            for load, shard in least_loaded:
                heappush(heap, (load + rounds * size, shard))
                quota[shard] += rounds
            remaining -= rounds * len(least_loaded)
        yield size, quota
