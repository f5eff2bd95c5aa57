"""Table storage in folders on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shadowsift.session import run_concurrently

LOCAL_FOLDER_ENV_VAR = "SHADOWSIFT_LOCAL_DIR"

_TABLE_METADATA_FILE = "_table.json"
_FORMAT_OPTIONS = {"csv": {"header": "true"}}


@dataclass(frozen=True)
class Folder:
    """A folder of tables and small text files. Existing contents are never overwritten."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> Folder:
        """The parent folder."""
        return Folder(self.spark, self.path.rstrip("/").rpartition("/")[0])

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write `df` as the new table `name` and read it back, which truncates its lineage.

        The format and schema are stored with the table, so reads need no schema inference.
        """
        table_folder = self / name
        writer = df.write.format(file_format).options(
            **_FORMAT_OPTIONS.get(file_format, {})
        )
        writer.partitionBy(*partition_by).save(table_folder.path)
        table_folder.write_json(
            _TABLE_METADATA_FILE,
            {"format": file_format, "schema": df.schema.jsonValue()},
        )
        return _load_tables([table_folder], file_format, df.schema)

    def write_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> list[DataFrame]:
        """Write several independent tables concurrently using `write`."""
        jobs = [
            partial(self.write, name, df, file_format) for name, df in tables.items()
        ]
        return run_concurrently(self.spark, jobs)

    def read(self, name: str) -> DataFrame:
        """Read the table `name`."""
        return read_from_folders([self], name)

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file."""
        file_system, path = (self / name)._locate()
        with closing(file_system.create(path, False)) as stream:
            stream.write(text.encode())

    def write_json(self, name: str, value: Any) -> None:
        """Write a small JSON file."""
        self.write_text(name, json.dumps(value))

    def read_json(self, name: str) -> Any:
        """Read a small JSON file."""
        file_system, path = (self / name)._locate()
        with closing(file_system.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def names(self) -> list[str]:
        """Return the sorted file and subfolder names, or an empty list if this folder does not exist."""
        file_system, path = self._locate()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def size(self) -> int:
        """Return the total size of this folder in bytes, including subfolders."""
        file_system, path = self._locate()
        return file_system.getContentSummary(path).getLength()

    def _locate(self) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )


def read_from_folders(folders: Sequence[Folder], name: str) -> DataFrame:
    """Read the table `name` from one or more folders in a single scan."""
    table_folders = [folder / name for folder in folders]
    metadata = table_folders[-1].read_json(_TABLE_METADATA_FILE)
    return _load_tables(
        table_folders, metadata["format"], StructType.fromJson(metadata["schema"])
    )


def new_shared_folder(spark: SparkSession, prefix: str) -> Folder:
    """An unused folder under `spark.checkpoint.dir`, where every executor can reach it."""
    return Folder(spark, _get_shared_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create a shared folder that is deleted when the application exits."""
    folder = new_shared_folder(spark, prefix)
    file_system, path = folder._locate()
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a new scratch folder and delete it when the context exits."""
    folder = create_scratch_folder(spark, "temporary")
    try:
        yield folder
    finally:
        file_system, path = folder._locate()
        file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch folder and read it back, so it is computed once and survives executor loss."""
    return create_scratch_folder(df.sparkSession, "intermediate").write("rows", df)


def _load_tables(
    table_folders: Sequence[Folder], file_format: str, schema: StructType
) -> DataFrame:
    reader = (
        table_folders[0]
        .spark.read.format(file_format)
        .options(**_FORMAT_OPTIONS.get(file_format, {}))
    )
    return reader.schema(schema).load([folder.path for folder in table_folders])


def _get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Local sessions fall back to `LOCAL_FOLDER_ENV_VAR`, then the warehouse."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return (
        os.environ.get(LOCAL_FOLDER_ENV_VAR)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/shadowsift"
    )
