"""Fault injection helpers that simulate a job crashing mid-write."""

import itertools
from contextlib import contextmanager
from unittest import mock

import pytest

from creditroll.sources import storage
from creditroll.sources.commits import Table


@contextmanager
def stopped_while_writing(table_name, writes_before=0):
    """Inject and expect a failure after a commit writes its data but before its success marker."""
    original_commit = Table.commit
    write_counter = itertools.count()

    def commit_or_fail(table, df, number=None):
        if (
            table.path.endswith(f"/{table_name}")
            and next(write_counter) == writes_before
        ):
            number = table.next_number() if number is None else number
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            )
            writer.parquet(f"{table.path}/commit-{number:08d}-stopped")
            raise RuntimeError("stopped for the test")
        return original_commit(table, df, number)

    with mock.patch.object(Table, "commit", commit_or_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def stopped_before_rename(renames_before):
    """Allow `renames_before` renames, then inject and expect a failure before the next one."""
    original_rename = storage.rename
    rename_counter = itertools.count()

    def rename_or_fail(*args):
        if next(rename_counter) == renames_before:
            raise RuntimeError("stopped for the test")
        original_rename(*args)

    with mock.patch.object(storage, "rename", rename_or_fail):
        with pytest.raises(RuntimeError, match="stopped for the test"):
            yield


def list_success_markers(directory):
    return sorted(directory.rglob("_SUCCESS"))
