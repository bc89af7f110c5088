"""Read and write datasets in a job's output directory."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallycart.runtime import is_local, ensure_shared_dir
from tallycart.sources import files, formats

log = logging.getLogger(__name__)

OUTPUT_SETTING = "spark.tallycart.outputDir"

# Staging directory for a dataset's next version, and archive for previous versions. Readers skip both.
_NEXT, _REPLACED = "_next", "_replaced"
_DATASET_NAME_PATTERN = re.compile(r"\w[\w.=-]*")
_SPARK_OUTPUT_PATTERN = re.compile(
    rf"part-.+|\w+=.+|_SUCCESS|_temporary|{_NEXT}|{_REPLACED}|__magic.*|\.spark-staging-.+|\..+\.crc"
)
# Restarts rely on static overwrite and _SUCCESS markers, so set both regardless of cluster defaults.
_STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


@dataclass(frozen=True)
class Outputs:
    """A collection of named datasets, each in its own subdirectory.

    Writing a dataset replaces only its subdirectory. The parent directory and any unrelated files
    in it are preserved.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, out_dir: str | None, job_name: str
    ) -> Outputs:
        """Return outputs rooted at ``out_dir``, defaulting to a new directory under ``OUTPUT_SETTING``.

        If that is unset, a cluster uses the warehouse directory because, unlike scratch space, it does not expire.
        """
        directory = out_dir or files.join(
            _default_root(spark), f"{job_name}-{uuid.uuid4().hex}"
        )
        log.info("%s writes to %s", job_name, directory)
        return cls(spark, directory)

    def path(self, name: str) -> str:
        """Return a dataset's path, validating the name to prevent path traversal."""
        if not _DATASET_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is not a plain dataset name.")
        return files.join(self.folder, name)

    def child(self, name: str) -> Outputs:
        """Return nested outputs for a group of datasets, or for a table written one partition at a time."""
        return Outputs(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the dataset was written completely."""
        return files.is_complete(self.spark, self.path(name))

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **options,
    ) -> None:
        """Write a dataset. Any previous version stays readable until the write completes, and is then archived."""
        if not files.exists(self.spark, self.path(name)):
            self.overwrite(name, df, file_format, partition_by, **options)
            return
        self._check_replaceable(name)
        self.child(_NEXT).overwrite(name, df, file_format, partition_by, **options)
        files.move(
            self.spark,
            self.path(name),
            self.child(_REPLACED).path(f"{name}.{uuid.uuid4().hex}"),
        )
        self.finish_switch(name)

    def finish_switch(self, name: str) -> None:
        """Promote a dataset's staged version if :meth:`write` has already archived the previous one."""
        if not files.exists(self.spark, self.path(name)) and self.child(_NEXT).has(
            name
        ):
            files.move(self.spark, self.child(_NEXT).path(name), self.path(name))

    def overwrite(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **options,
    ) -> None:
        """Overwrite a dataset in place, discarding the previous version."""
        self._check_replaceable(name)
        writer = (
            formats.build_writer(df, file_format)
            .mode("overwrite")
            .options(**_STATIC_OVERWRITE_OPTIONS, **options)
        )
        writer.partitionBy(*partition_by).save(self.path(name))

    def write_partitions(self, name: str, df: DataFrame, partition_column: str) -> None:
        """Replace only the partitions present in ``df``, using dynamic partition overwrite."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition_column).parquet(self.path(name))

    def read(
        self, name: str, schema: StructType | str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read a dataset, which must exist."""
        return formats.build_reader(self.spark, file_format, schema).load(
            self.path(name)
        )

    def find(
        self, name: str, schema: StructType | str, file_format: str = "parquet"
    ) -> DataFrame | None:
        """Read a dataset, or return ``None`` if it is missing or incomplete."""
        if self.has(name):
            return self.read(name, schema, file_format)
        log.warning("There is no complete dataset at %s.", self.path(name))
        return None

    def publish(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write a dataset and read it back from storage."""
        self.write(name, df, file_format)
        return self.read(name, df.schema, file_format)

    def _check_replaceable(self, name: str) -> None:
        if not all(
            map(
                _SPARK_OUTPUT_PATTERN.fullmatch,
                files.list_dir(self.spark, self.path(name)),
            )
        ):
            raise FileExistsError(
                f"{self.path(name)} holds something other than a dataset and will not be replaced."
            )


def _default_root(spark: SparkSession) -> str:
    if configured_dir := spark.conf.get(OUTPUT_SETTING, None):
        return configured_dir
    if is_local(spark):
        return ensure_shared_dir(spark)
    return files.join(spark.conf.get("spark.sql.warehouse.dir"), "tallycart")
