"""Runtime helpers for multi-step jobs: shared storage, lineage truncation and concurrent actions."""

from __future__ import annotations

import io
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Hashable, Iterable, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallycart.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

_LIBRARY_ARCHIVE = "tallycart.zip"

_setup_lock = threading.RLock()


def ensure_shared_dir(spark: SparkSession) -> str:
    """Ensure that checkpointing is enabled and return the directory shared by all executors.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only a local session falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_local_temp_dir(spark))
    return configured_dir or sc.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def _create_local_temp_dir(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return tempfile.mkdtemp(prefix="tallycart-")


def unique_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{ensure_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors' Python workers, unless ``--py-files`` already provides it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _setup_lock:
        if not package_dir.is_dir() or any(
            path.endswith(_LIBRARY_ARCHIVE) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = files.qualify_path(
            spark, files.join(unique_shared_path(spark, "library"), _LIBRARY_ARCHIVE)
        )
        with files.new_file(spark, path) as write:
            write(buffer.getvalue())
        sc.addPyFile(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    ensure_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so readers of large data can prune columns and partitions."""
    staging_dir = unique_shared_path(rows.sparkSession, "staged")
    rows.write.partitionBy(*partition_by).parquet(staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def literal_frame(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> dict[Item, Result]:
    """Run an independent Spark action for each item concurrently, to make use of idle cores.

    On failure, pending actions are cancelled and the first exception is raised once running actions finish.
    """
    with ThreadPoolExecutor(at_once) as pool:
        # Wrap each action separately so it gets its own copy of Spark's local properties.
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        done, _ = wait(futures.values(), return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
    for future in done:
        future.result()
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run ``steps`` with :func:`map_concurrently` and return their results in argument order."""
    return list(map_concurrently(spark, lambda step: step(), steps).values())
