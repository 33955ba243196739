"""Byte-level prediction by partial matching (PPM), with escape method C and symbol exclusion.

See Cleary and Witten (1984) and Moffat, "Implementing the PPM Data Compression Scheme" (1990). The model is
pretrained: counts are not updated during scoring, so a byte's code length depends only on the immediately
preceding bytes.

The context trie is stored as a table keyed by ``order`` and ``gram``. A ``gram`` packs ``order`` context bytes and the
predicted symbol into one integer, with the symbol in the lowest byte. Dropping the lowest byte gives the parent node,
and dropping the highest gives the same symbol in the next shorter context.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import sizes_to_offsets
from creditloom.sources.scratch import materialize

ALPHABET_SIZE = 256
MAX_ORDER = 6
# Nearly all n-grams share a few nodes near the root, so nodes up to this order are broadcast to avoid a skewed
# shuffle join. There are at most 256 + 256 ** 2 of them.
BROADCAST_ORDER = 1
# Sentinel byte that never occurs in UTF-8. It pads the context before a text and serves as the end marker.
BOUNDARY = b"\xff"


def extract_ngrams(texts: Sequence[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-order n-gram ending at each byte and end marker, and each text's offset into them."""
    data = b"".join(BOUNDARY * 7 + text + BOUNDARY for text in texts)
    windows = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    offsets = sizes_to_offsets([len(text) + 1 for text in texts])
    text_windows = [
        windows[start + 7 * row :][: len(text) + 1]
        for row, (start, text) in enumerate(zip(offsets, texts))
    ]
    ngrams = np.concatenate(text_windows, dtype=np.uint64)
    ngrams &= ALPHABET_SIZE ** (order + 1) - 1
    return ngrams, offsets


def build_context_trie(counts: DataFrame, order: int) -> DataFrame:
    """Build the trie nodes (``order``, ``gram``, ``count``) from the training counts of the highest-order n-grams."""
    suffixes = _with_suffixes(counts.where(F.col("count") > 0), order)
    nodes = suffixes.groupBy("order", F.col("suffix").alias("gram")).agg(
        F.sum("count").alias("count")
    )
    return materialize(nodes, "trie")


def log_probabilities(trie: DataFrame, ngrams: DataFrame, order: int) -> DataFrame:
    """Compute the ``log10`` probability of the symbol given its context, for each distinct highest-order ``gram``.

    Coding starts in the longest context. A context that has seen the symbol assigns it ``count / (total + distinct)``.
    Otherwise it escapes with ``distinct / (total + distinct)``, and its symbols are excluded from the total and
    distinct counts of shorter contexts. Escaping the empty context gives a uniform distribution over remaining bytes.
    """
    suffixes = _with_suffixes(ngrams.select("gram"), order).withColumn(
        "context", F.shiftright("suffix", 8)
    )
    nodes = trie.withColumnRenamed("gram", "suffix")
    contexts = _aggregate_contexts(trie)

    def join_trie_stats(
        order_filter: Column, hint: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        counts_df = suffixes.where(order_filter).join(
            hint(nodes.where(order_filter)), ["order", "suffix"], "left"
        )
        return counts_df.join(
            hint(contexts.where(order_filter)), ["order", "context"], "left"
        )

    def get_stat(length: int, name: str) -> Column:
        return F.coalesce(
            F.max(F.when(F.col("order") == length, F.col(name))), F.lit(0)
        )

    # A context's symbols are a superset of any longer context's, so exclusion only needs the next higher order.
    prob = 1 / F.greatest(ALPHABET_SIZE - get_stat(0, "distinct"), F.lit(1))
    for length in range(order + 1):
        distinct = get_stat(length, "distinct") - get_stat(length + 1, "distinct")
        mass = get_stat(length, "total") - get_stat(length + 1, "excludes") + distinct
        escape_prob = F.when(distinct > 0, distinct / mass).otherwise(1.0)
        prob = F.when(
            get_stat(length, "count") > 0, get_stat(length, "count") / mass
        ).otherwise(escape_prob * prob)
    is_near_root = F.col("order") <= BROADCAST_ORDER
    stats_df = join_trie_stats(is_near_root, F.broadcast).unionByName(
        join_trie_stats(~is_near_root)
    )
    return stats_df.groupBy("gram").agg(F.log10(prob).alias("log10"))


def _aggregate_contexts(trie: DataFrame) -> DataFrame:
    """Compute each context's ``total`` count, ``distinct`` symbols and the count it ``excludes`` one order lower."""
    lower_order = trie.select(F.col("order") + 1, "gram", "count").toDF(
        "order", "link", "below"
    )
    joined = trie.withColumn("link", _lowest_bytes("gram", F.col("order"))).join(
        lower_order, ["order", "link"], "left"
    )
    return joined.groupBy("order", F.shiftright("gram", 8).alias("context")).agg(
        F.sum("count").alias("total"),
        F.count("*").alias("distinct"),
        F.sum("below").alias("excludes"),
    )


def _with_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    exploded_df = ngrams.withColumn(
        "order", F.explode(F.sequence(F.lit(0), F.lit(order)))
    )
    return exploded_df.withColumn("suffix", _lowest_bytes("gram", F.col("order") + 1))


def _lowest_bytes(column: str, num_bytes: Column) -> Column:
    return F.col(column) % F.call_function(
        "shiftleft", F.lit(1).cast("long"), 8 * num_bytes
    )
