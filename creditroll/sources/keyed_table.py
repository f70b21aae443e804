"""A table with one current row per key, updated by upserts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditroll.frames import columns
from creditroll.operators.cleaning import keep_first_per_key
from creditroll.operators.joins import null_safe_join, possible_matches
from creditroll.sources.commits import Table

# Snapshot interval: looking up replaced rows reads one snapshot and fewer than this many upserts.
UPSERTS_PER_SNAPSHOT = 16


class KeyedTable:
    """A merge-on-read table: upserts commit only changed rows; reads take each key's latest row."""

    def __init__(self, versions: Table, keys: Sequence[str]):
        self.versions = versions
        self.snapshots = Table(versions.spark, f"{versions.path}-snapshots")
        self.keys = list(keys)

    def upsert(self, updates: DataFrame, version: int) -> None:
        """Upsert `updates`, which must be unique by key. No-op if `version` is already committed."""
        self.versions.commit(
            updates.withColumn("upsert_no", F.lit(version).cast("long")), version
        )

    def current(self) -> DataFrame:
        """Return the latest row for each key.

        The first commit, usually the largest, is only anti-joined rather than deduplicated.
        """
        versions = list(self.versions.commits())
        if len(versions) < 2:
            return self.versions.latest().drop("upsert_no")
        base = self.versions.read(versions[0])
        changes = self.versions.everything(after=versions[0])
        changed_keys = changes.select(*columns(self.keys))
        unchanged = null_safe_join(base, changed_keys, self.keys, "left_anti")
        return unchanged.drop("upsert_no").unionByName(self._newest(changes))

    def replaced_by(self, updates: DataFrame, version: int) -> DataFrame:
        """Return the latest row before `version` for each key in `updates`."""
        candidates = possible_matches(self._history(version), updates, self.keys)
        keys = updates.select(*columns(self.keys))
        return self._newest(null_safe_join(candidates, keys, self.keys, "left_semi"))

    def _history(self, before: int) -> DataFrame:
        """Read the last snapshot and subsequent upserts, up to but excluding version `before`.

        Compacts them into a new snapshot once there are `UPSERTS_PER_SNAPSHOT` such upserts.
        """
        base = max(
            (version for version in self.snapshots.commits() if version < before),
            default=-1,
        )
        delta_versions = [
            version for version in self.versions.commits() if base < version < before
        ]
        dfs = [self.snapshots.read(base)] if base >= 0 else []
        dfs += [self.versions.everything(base, before)] if delta_versions else []
        history = reduce(DataFrame.unionByName, dfs)
        if len(delta_versions) < UPSERTS_PER_SNAPSHOT:
            return history
        self.snapshots.commit(
            keep_first_per_key(history, self.keys, [F.desc("upsert_no")]),
            delta_versions[-1],
        )
        return self.snapshots.read(delta_versions[-1])

    def _newest(self, history: DataFrame) -> DataFrame:
        return keep_first_per_key(history, self.keys, [F.desc("upsert_no")]).drop(
            "upsert_no"
        )
