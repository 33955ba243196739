"""Extract the main text of web pages by classifying their leaf blocks with a linear-chain conditional random field.

The CRF is trained on labelled pages: a table of ``html`` and ``is_main``, which has one label per leaf block. Besides
custom data, there are two built-in sources. :func:`label_by_landmarks` labels crawled pages that mark up their main
content, and :func:`load_sample_layouts` adds hand-labelled layouts that a crawl may lack, some without any landmarks.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from functools import lru_cache
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.crf import LinearChainCrf, ChainBatch
from creditloom.llm.frames import bounded_sample, with_text_results
from creditloom.llm.html_blocks import AncestorContext, Block, Zone, parse_leaf_blocks
from creditloom.sources.parquet import create_small_df

NUM_FEATURE_BUCKETS = 1 << 16
# For training, each page is split into chains of at most this many blocks.
BLOCKS_PER_CHAIN = 48
# In the sample layouts, every main content block starts with this marker.
MAIN_CONTENT_MARKER = "¶"


def extract_main_text(
    pages: DataFrame,
    model: LinearChainCrf,
    html_column: str = "html",
    output_column: str = "text",
) -> DataFrame:
    """Add or replace ``output_column`` with each page's main text, in one pass without a shuffle.

    The main content blocks are joined by single spaces in page order. A page that is null, empty or has no main block
    yields an empty string. Pages of any length or depth are parsed in full, and the result is deterministic.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def extract_texts(html_batch: list[bytes]) -> list[list[str]]:
        return [
            [
                extract_page_text(page.decode(errors="replace"), broadcast_model.value)
                for page in html_batch
            ]
        ]

    return with_text_results(
        pages, html_column, extract_texts, f"`{output_column}` string"
    )


def extract_page_text(html: str, model: LinearChainCrf) -> str:
    """Return the main text of a single page."""
    blocks = parse_leaf_blocks(html)
    return " ".join(
        block.text
        for block, is_main in zip(blocks, model.decode(extract_block_features(blocks)))
        if is_main
    )


def fit_extractor(labelled_pages: DataFrame, max_chains: int = 2_000) -> LinearChainCrf:
    """Train a CRF on up to ``max_chains`` chains, sampled by hash. Only the sample is collected to the driver.

    Pages with a null label or without exactly one label per block are skipped. With no pages, the model extracts nothing.
    """

    def extract_features(html_batch: list[bytes]) -> list[list]:
        return [
            [
                extract_block_features(parse_leaf_blocks(page.decode(errors="replace")))
                for page in html_batch
            ]
        ]

    pages = with_text_results(
        labelled_pages.select("html", "is_main"),
        "html",
        extract_features,
        "features array<array<int>>",
    )
    num_blocks = F.size("features")
    pages = pages.where(
        (num_blocks > 0)
        & (num_blocks == F.size("is_main"))
        & F.forall("is_main", F.isnotnull)
    )
    chains = pages.withColumn(
        "first", F.explode(F.sequence(F.lit(1), num_blocks, F.lit(BLOCKS_PER_CHAIN)))
    )
    chains = chains.select(
        *(
            F.slice(name, "first", BLOCKS_PER_CHAIN).alias(name)
            for name in ("features", "is_main")
        )
    )
    sample = (
        chains.orderBy(F.xxhash64("features", "is_main")).limit(max_chains).toArrow()
    )
    return LinearChainCrf.fit(
        ChainBatch(
            sample["features"].combine_chunks(),
            sample["is_main"].combine_chunks(),
            NUM_FEATURE_BUCKETS,
        )
    )


def label_by_landmarks(
    pages: DataFrame, html_column: str = "html", max_pages: int = 400
) -> DataFrame:
    """Label a sample of up to ``max_pages`` pages using their landmarks. Pages with no marked main text are dropped."""

    def label_blocks(html_batch: list[bytes]) -> list[list]:
        parsed_pages = (
            parse_leaf_blocks(page.decode(errors="replace")) for page in html_batch
        )
        return [
            [
                [block.ancestry.zone == Zone.MAIN for block in blocks]
                for blocks in parsed_pages
            ]
        ]

    sample = bounded_sample(
        pages.select(F.col(html_column).alias("html")), max_pages
    ).distinct()
    return with_text_results(
        sample, "html", label_blocks, "is_main array<boolean>"
    ).where(F.array_contains("is_main", True))


def load_sample_layouts(spark: SparkSession) -> DataFrame:
    """Load the hand-labelled pages bundled with the library. Their text is synthetic."""
    pages = [
        page.read_text(encoding="utf-8")
        for page in (files(__package__) / "labelled_pages").iterdir()
    ]
    rows = [
        (
            page.replace(MAIN_CONTENT_MARKER, ""),
            [
                block.text.startswith(MAIN_CONTENT_MARKER)
                for block in parse_leaf_blocks(page)
            ],
        )
        for page in sorted(pages)
    ]
    return create_small_df(spark, rows, "html string, is_main array<boolean>")


def extract_block_features(blocks: Sequence[Block]) -> list[list[int]]:
    """Return the hashed ancestor and text features for each block of a page."""
    marks_main = any(block.ancestry.zone == Zone.MAIN for block in blocks)
    return [
        [
            *_extract_ancestor_features(block.ancestry, marks_main),
            *_extract_text_features(block, marks_main),
        ]
        for block in blocks
    ]


@lru_cache(maxsize=1 << 12)
def _extract_ancestor_features(
    ancestry: AncestorContext, marks_main: bool
) -> tuple[int, ...]:
    zone = _zone_name(ancestry, marks_main)
    feature_names = [
        "",
        f"tag {ancestry.block_tag}",
        *(f"below {name}" for name in sorted(ancestry.context)),
    ]
    return tuple(_hash_feature(f"{zone} {name}") for name in feature_names)


def _extract_text_features(block: Block, marks_main: bool) -> list[int]:
    zone = _zone_name(block.ancestry, marks_main)
    text = block.text
    feature_names = [
        f"words {min((text.count(' ') + 1).bit_length(), 6)}",
        f"letters {min(len(text).bit_length(), 8)}",
        f"links {round(2 * block.link_share)}",
        f"ends with {'a letter' if text[-1].isalnum() else text[-1]}",
        *(f"has {symbol}" for symbol in "©|»·" if symbol in text),
    ]
    return [_hash_feature(f"{zone} {name}") for name in feature_names]


def _zone_name(ancestry: AncestorContext, marks_main: bool) -> str:
    """Return the prefix that scopes features by zone: a long paragraph is a different signal in articles and comments."""
    return (
        "beside main"
        if marks_main and ancestry.zone == Zone.UNMARKED
        else ancestry.zone
    )


def _hash_feature(name: str) -> int:
    return zlib.crc32(name.encode(errors="replace")) % NUM_FEATURE_BUCKETS
