"""Crash-safe output tables with atomic commits.

A table is a directory of numbered commits. Each is a regular Spark output in a new subdirectory
and becomes visible once Spark writes its `_SUCCESS` marker. Nothing is overwritten or deleted, so
a job can fail at any point: readers still see the last complete state, and a restart skips existing
commits. Use `latest` when each commit is a full snapshot, and `everything` when each appends rows.
A table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from creditroll.sources import storage

log = logging.getLogger(__name__)


class Table:
    """A Parquet table. Subclasses store other formats by overriding `_writer` and `_load`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema

    def commits(self) -> dict[int, str]:
        """Return the directory of each complete commit, keyed by number in ascending order."""
        return self._find("*")

    def has(self, commit_no: int) -> bool:
        """Return whether commit `commit_no` is complete, without scanning the other commits."""
        return bool(self._find(f"{commit_no:08d}"))

    def next_number(self) -> int:
        return max(self.commits(), default=-1) + 1

    def commit(self, df: DataFrame, commit_no: int | None = None) -> str:
        """Write `df` as the next commit, or as commit `commit_no` unless it already exists.

        Returns the commit directory.
        """
        if commit_no is None:
            commit_no = self.next_number()
        elif commit_dir := self._find(f"{commit_no:08d}").get(commit_no):
            log.info("Keeping %s, which is complete", commit_dir)
            return commit_dir
        commit_dir = self._new_folder(commit_no)
        self._save(df, commit_dir)
        log.info("Wrote %s", commit_dir)
        return commit_dir

    def read(self, commit_no: int) -> DataFrame:
        """Read a single commit."""
        return self._read_folders(list(self._find(f"{commit_no:08d}").values()))

    def latest(self) -> DataFrame:
        """Read the latest commit."""
        return self._read_folders(list(self.commits().values())[-1:])

    def everything(
        self, after: float = -math.inf, before: float = math.inf
    ) -> DataFrame:
        """Read all commits, or only those numbered strictly between `after` and `before`."""
        commits = self.commits().items()
        return self._read_folders(
            [path for commit_no, path in commits if after < commit_no < before]
        )

    def _find(self, commit_glob: str) -> dict[int, str]:
        marker_glob = (
            f"{storage.escape_glob(self.path)}/commit-{commit_glob}-*/_SUCCESS"
        )
        file_system, pattern = storage.resolve_hadoop_path(self.spark, marker_glob)
        markers = file_system.globStatus(pattern)
        dir_names = sorted(
            marker.getPath().getParent().getName() for marker in markers or []
        )
        return {int(name.split("-")[1]): f"{self.path}/{name}" for name in dir_names}

    def _read_folders(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(f"{self.path} holds no complete commit")
        df = self._load([storage.escape_glob(path) for path in paths])
        self.schema = self.schema or df.schema
        return df

    def _new_folder(self, commit_no: int) -> str:
        return f"{self.path}/commit-{commit_no:08d}-{uuid.uuid4().hex[:8]}"

    def _save(self, df: DataFrame, commit_dir: str) -> None:
        self._marked_writer(df).save(commit_dir)
        self.schema = self.schema or df.schema

    def _marked_writer(self, df: DataFrame) -> DataFrameWriter:
        return self._writer(df).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def _load(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.load(list(paths), "parquet", self.schema)
