"""Atomic output commits.

Jobs never overwrite earlier results. Each output is written to a new subfolder, which becomes
visible only once an empty commit marker with the same name exists. Readers therefore never see
partial output from a failed job, and a rerun replaces a result atomically when it completes:

    <output>/00000001.export.3fa85f64/...
    <output>/00000002.export.9b2c11d0/...
    <output>/_committed/00000001.export.3fa85f64

Only one application at a time may write to an output folder.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shadowsift.sources.folders import Folder, new_shared_folder, read_from_folders
from shadowsift.sources.local import create_empty_df

logger = logging.getLogger(__name__)

_COMMITTED_MARKER = "_committed"


@dataclass(frozen=True)
class Journal:
    """An append-only log of committed entries, each a folder of tables with a tag such as `batch-7`.

    Journals with a different `markers` folder can track other stages of the same entries.
    """

    folder: Folder
    markers: str = _COMMITTED_MARKER

    def entries(self) -> list[Folder]:
        """Return the committed entries, oldest first."""
        return [self.folder / name for name in self._committed()]

    def by_tag(self) -> dict[str, Folder]:
        """Return the latest committed entry for each tag."""
        return {name.split(".")[1]: self.folder / name for name in self._committed()}

    @contextmanager
    def append(self, tag: str) -> Iterator[Folder]:
        """Yield a new entry and commit it if the context exits without an exception."""
        existing_names = {
            *self._committed(),
            *(
                Journal(self.folder)._committed()
                if self.markers != _COMMITTED_MARKER
                else ()
            ),
        }
        last_seq_no = max(
            (int(name.split(".")[0]) for name in existing_names), default=0
        )
        name = f"{last_seq_no + 1:08d}.{tag}.{uuid.uuid4().hex[:8]}"
        yield self.folder / name
        self.commit(self.folder / name)

    def commit(self, entry: Folder) -> None:
        """Write the commit marker for `entry`, a subfolder yielded by `append`."""
        (self.folder / self.markers).write_text(entry.name, "")
        logger.debug("committed %s", entry.path)

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read table `name` from all committed entries, or return an empty DataFrame with `schema` if there are none."""
        entries = self.entries()
        return (
            read_from_folders(entries, name)
            if entries
            else create_empty_df(self.folder.spark, schema)
        )

    def _committed(self) -> list[str]:
        return [
            name
            for name in (self.folder / self.markers).names()
            if not name.startswith(".")
        ]


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> Folder:
    """The folder `output`, or without one a new folder for `job` under `spark.checkpoint.dir`."""
    folder = Folder(spark, output) if output else new_shared_folder(spark, job_name)
    logger.info("%s writes to %s", job_name, folder.path)
    return folder


def publish(
    spark: SparkSession, output: str | None, job_name: str
) -> AbstractContextManager[Folder]:
    """Yield the folder for a new job result, which replaces the previous one when the context exits successfully."""
    return Journal(resolve_output_folder(spark, output, job_name)).append(job_name)


def current_result(spark: SparkSession, output: str) -> Folder:
    """Return the latest committed result in `output`."""
    entries = Journal(Folder(spark, output)).entries()
    if not entries:
        raise FileNotFoundError(f"no complete result in {output}")
    return entries[-1]
