"""Replay historical data from stored tables through a streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand

from depotwise.session import session_settings
from depotwise.sources.tables import Tables
from depotwise.storage import create_scratch_folder
from depotwise.streaming.job import StreamJob, read_table_stream

_ROWS_PER_PARTITION = 2_000_000


def replay(
    job: StreamJob, tables: Tables, num_deliveries: int = 3, seed: int = 0
) -> DataFrame:
    """Stream the job's input tables in ``num_deliveries`` random splits and return its result.

    The job stops after each delivery and resumes from its checkpoint for the next.
    """
    spark = job.home.spark
    work_dir = create_scratch_folder(spark, "replay")
    staging_dir = work_dir / "pending"
    landing_dir = work_dir / "landed"
    for index, name in enumerate(job.inputs):
        df = tables[name].withColumn(
            "delivery", floor(rand(seed + index) * num_deliveries)
        )
        df.write.partitionBy("delivery").parquet((staging_dir / name).uri)
    streams = {
        name: read_table_stream((landing_dir / name).create(), name)
        for name in job.inputs
    }

    with session_settings(spark, _get_state_partition_conf(job, tables)):
        for delivery in range(num_deliveries):
            for name in job.inputs:
                for partition in (staging_dir / name).names(f"delivery={delivery}"):
                    (staging_dir / name / partition).move_to(
                        landing_dir / name / partition
                    )
            job.catch_up(streams)
    work_dir.discard()
    return job.result()


def _get_state_partition_conf(job: StreamJob, tables: Tables) -> dict[str, str]:
    """Return the shuffle partition setting for a stateful job, sized from its input row count.

    The number of state partitions is fixed at the query's first start, so AQE cannot adjust it.
    """
    if not job.keeps_state:
        return {}
    row_count = sum(tables[name].count() for name in job.inputs)
    cores = job.home.spark.sparkContext.defaultParallelism
    return {
        "spark.sql.shuffle.partitions": str(
            max(cores, row_count // _ROWS_PER_PARTITION)
        )
    }
