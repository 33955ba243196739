"""Replay an archived table through a streaming job, to rebuild its state or to test it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.splitting import batch_conditions
from creditloom.sources.delimited import restore_files, stream_lines
from creditloom.sources.scratch import create_scratch_folder
from creditloom.sources.storage import join_path, make_folder, matching, move
from creditloom.streaming.base import StreamJob, stream_table

NUM_BATCHES = 3


def replay_table(
    job: StreamJob, df: DataFrame, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Replay all rows of ``df`` through a job in batches ordered by ``received_at``, and return its result.

    The job stops after each batch and resumes from its checkpoint for the next, as it
    would when a scheduler triggers it on file arrival.
    """
    spark = job.spark
    scratch_dir = create_scratch_folder(job.spark, "replay")
    staging_dir = join_path(scratch_dir, "pending")
    input_dir = join_path(scratch_dir, "inbox")
    df = df.select(*job.columns)
    conditions = batch_conditions(df, "received_at", num_batches)
    delivery_id = F.coalesce(
        *(
            F.when(condition, f"{index:06d}")
            for index, condition in enumerate(conditions)
        )
    )
    df.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
        staging_dir
    )
    make_folder(spark, input_dir)
    for partition_dir in matching(spark, join_path(staging_dir, "delivery=*")):
        move(
            spark, partition_dir, join_path(input_dir, partition_dir.rpartition("=")[2])
        )
        job.run(stream_table(spark, input_dir, df.schema))
    return job.read()


def replay_lines(lines_df: DataFrame, num_batches: int = NUM_BATCHES) -> DataFrame:
    """Restore archived lines to files and return a stream that reads them in about ``num_batches`` micro-batches."""
    spark = lines_df.sparkSession
    input_dir = restore_files(
        lines_df, join_path(create_scratch_folder(spark, "replay"), "inbox")
    )
    num_files = len(spark.read.text(input_dir, recursiveFileLookup=True).inputFiles())
    return stream_lines(
        spark, input_dir, files_per_batch=math.ceil(num_files / num_batches)
    )
