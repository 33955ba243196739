import heapq
import random
import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditloom.llm import queries
from creditloom.llm.sharding import assign_shards, allocate_groups
from tests.llm.corpus import create_documents_df, read_sample_rows

SCHEMA = "doc_id long, `group` string, size int, slot string"


def assign_shards_sequentially(sizes, num_shards):
    """Greedily assign each size to the least-loaded shard. ``sizes`` must be in descending order."""
    heap = [(0, shard) for shard in range(num_shards)]
    return [
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))[1] for size in sizes
    ]


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(
    st.dictionaries(
        st.integers(1, 12) | st.integers(1, 3_000), st.integers(1, 90), max_size=8
    ),
    st.integers(1, 9),
)
def test_batch_allocation_matches_sequential_assignment(counts, num_shards):
    sizes = sorted(Counter(counts).elements(), reverse=True)
    quotas = allocate_groups(sorted(counts.items(), reverse=True), num_shards)
    actual = {
        (size, shard): count for size, quota in quotas for shard, count in quota.items()
    }
    assert actual == Counter(zip(sizes, assign_shards_sequentially(sizes, num_shards)))


def test_allocation_does_not_iterate_over_individual_groups():
    _, (_, quota) = allocate_groups([(10**15, 1), (3, 15 * 10**10)], 16)
    assert quota == dict.fromkeys(range(1, 16), 10**10)


def test_assign_shards_matches_sequential_assignment(spark, many_partitions):
    rng = random.Random(1)
    rows = [
        (doc_id, f"g{rng.randrange(300):03d}", rng.randrange(1, 6), "old")
        for doc_id in range(400)
    ]
    rows += [(7, "hot", 2, None)] * 200 + [
        (None, None, 4, "old"),
        (None, None, None, "old"),
        (9, "void", -3, "old"),
    ]
    group_sizes = Counter()
    for _, group, size, _ in rows:
        group_sizes[group] += max(size or 0, 0)
    sizes = sorted((max(total, 1) for total in group_sizes.values()), reverse=True)
    sharded_rows = assign_shards(
        create_documents_df(spark, rows, SCHEMA),
        5,
        F.col("size"),
        F.col("group"),
        F.col("doc_id"),
    ).collect()
    assert Counter(row[:3] for row in sharded_rows) == Counter(row[:3] for row in rows)
    actual = Counter(
        (max(group_sizes[group], 1), shard)
        for group, shard in {(row.group, row.shard) for row in sharded_rows}
    )
    assert actual == Counter(zip(sizes, assign_shards_sequentially(sizes, 5)))
    assert_contiguous_slots(sharded_rows)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(
        create_documents_df(spark, [], SCHEMA),
        3,
        F.col("size"),
        F.col("group"),
        F.col("doc_id"),
    ).isEmpty()


def test_null_empty_and_long_texts_have_sizes_and_checksums(spark, tmp_path):
    create_documents_df(spark, [(1, None), (2, ""), (3, "é" * 10**6)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(queries.balanced_shards(spark, str(tmp_path)).collect()) == [
        (1, 1, 0, "bytes", 1, 0, None),
        (2, 1, 0, "bytes", 1, 1, None),
        (3, 2_000_001, zlib.crc32("é".encode() * 10**6), "bytes", 0, 0, None),
    ]


def test_query_balances_shard_bytes_and_colocates_duplicates(spark, sample_book):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_sample_rows(sample_book, "documents", "doc_id", "text")
    }
    sharded_rows = queries.balanced_shards(spark, sample_book).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in sharded_rows) == sorted(expected)
    assert len({(texts[row.doc_id], row.shard) for row in sharded_rows}) == len(
        set(texts.values())
    )
    shard_sizes = [
        sum(row.size for row in sharded_rows if row.shard == shard)
        for shard in range(16)
    ]
    assert max(shard_sizes) < 1.001 * min(shard_sizes)
    assert_contiguous_slots(sharded_rows)
