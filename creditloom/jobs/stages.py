"""Resumable jobs: a stage is skipped if its output is committed and its inputs and settings are unchanged."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from creditloom.sources.storage import (
    join_path,
    exists,
    get_commit_time,
    list_files,
    make_empty_file,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A Parquet directory built by a job. The ``repr`` of ``made_from`` identifies its inputs and settings."""

    spark: SparkSession
    location: str
    made_from: object

    def is_done(self) -> bool:
        """Return whether the output is committed and was built from the current inputs and settings."""
        return get_commit_time(self.spark, self.location) is not None and exists(
            self.spark, self._receipt
        )

    def ensure(self, build: Callable[[str], object], force: bool = False) -> None:
        """Call ``build(location)`` to overwrite the output, unless it is up to date and ``force`` is false."""
        if self.is_done() and not force:
            log.info("keeping %s, which is up to date", self.location)
            return
        log.info("building %s", self.location)
        build(self.location)
        make_empty_file(self.spark, self._receipt)

    def edition(self) -> tuple:
        """Return an identifier for this build, for use as the ``made_from`` of downstream stages."""
        return self.made_from, get_commit_time(self.spark, self.location)

    @property
    def _receipt(self) -> str:
        digest = hashlib.sha256(repr(self.made_from).encode()).hexdigest()
        return join_path(self.location, f"_made_from_{digest[:16]}")


def fingerprint() -> Column:
    """Return an aggregate hash over :func:`list_files` that changes when a file is added, removed or modified."""
    return F.bit_xor(F.xxhash64("file_path", "file_size", "file_modification_time"))


def compute_fingerprint(spark: SparkSession, location: str) -> int | None:
    """Compute the :func:`fingerprint` of the files at ``location``.

    Call this before reading them, so that a file arriving in between triggers a rebuild instead of being missed.
    """
    return list_files(spark, location).agg(fingerprint()).first()[0]
