"""Crash-safe exports, published at the fixed location `path/current` for downstream tools.

A new export is staged next to the current one. One rename then backs up the old export and a
second promotes the new one. Both directories share an export ID, so a job interrupted between the
renames can be detected from the matching pair. Each export supports one writer at a time and
requires a file system with atomic directory renames.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from creditroll.sources import storage

log = logging.getLogger(__name__)

CURRENT = "current"
STAGED = "_staged-"
REPLACED = "_replaced-"


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> str:
    """Call `write_fn` on a staging directory, promote it to current, and return the final path.

    The previous export is retained as `_replaced-*`.
    """
    path = str(path).rstrip("/")
    export_id = uuid.uuid4().hex
    recover_interrupted_export(spark, path)
    staging_dir = f"{path}/{STAGED}{export_id}"
    current_dir = f"{path}/{CURRENT}"
    write_fn(staging_dir)
    if storage.exists(spark, current_dir):
        storage.rename(spark, current_dir, f"{path}/{REPLACED}{export_id}")
    storage.rename(spark, staging_dir, current_dir)
    return current_dir


def get_current_export(spark: SparkSession, path: str) -> str:
    """Return the current export's path, or the previous one's if a publish is between renames.

    This is read-only, so it needs no write permission.
    """
    path = str(path).rstrip("/")
    if export_id := _find_interrupted_stamp(spark, path):
        return f"{path}/{REPLACED}{export_id}"
    if not storage.exists(spark, f"{path}/{CURRENT}"):
        raise FileNotFoundError(f"{path} holds no complete export")
    return f"{path}/{CURRENT}"


def recover_interrupted_export(spark: SparkSession, path: str) -> None:
    """Promote the staged export if a publish was interrupted between its two renames."""
    if export_id := _find_interrupted_stamp(spark, path):
        log.warning("Finishing the export to %s, which had stopped", path)
        storage.rename(spark, f"{path}/{STAGED}{export_id}", f"{path}/{CURRENT}")


def _find_interrupted_stamp(spark: SparkSession, path: str) -> str | None:
    names = set(storage.list_dir(spark, path))
    if CURRENT in names:
        return None
    staged_ids = (
        name.removeprefix(STAGED) for name in names if name.startswith(STAGED)
    )
    return next(
        (export_id for export_id in staged_ids if REPLACED + export_id in names), None
    )
