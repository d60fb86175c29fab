"""Journaled writes that are staged and then published, so they can be recovered after a restart."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from lauter import files


@dataclass(frozen=True)
class Journal:
    """A write-ahead journal with one entry directory per write attempt.

    Partially staged entries are ignored. Fully staged entries are passed to ``publish``, and passed again on
    recovery if publishing was interrupted, so ``publish`` must be idempotent.
    """

    spark: SparkSession
    folder: str
    publish: Callable[[str], None]

    def write(self, stage: Callable[[str], None]) -> None:
        """Call ``stage`` to populate a new journal entry, then publish it."""
        with files.scratch_folder(self.spark, self.folder) as entry_dir:
            stage(entry_dir)
            files.touch(self.spark, f"{entry_dir}/ready")
            self._finish(entry_dir)

    def recover(self) -> None:
        """Publish any entries that are fully staged but not marked as published."""
        for name in files.list_directory(self.spark, self.folder):
            markers = files.list_directory(self.spark, f"{self.folder}/{name}")
            if "ready" in markers and "published" not in markers:
                self._finish(f"{self.folder}/{name}")

    def _finish(self, entry_dir: str) -> None:
        self.publish(entry_dir)
        files.touch(self.spark, f"{entry_dir}/published")


@dataclass(frozen=True)
class AtomicAppender:
    """Appends files to the table at ``root`` with all-or-nothing semantics.

    Spark's built-in append shares one temporary directory across attempts, so it also commits output left
    behind by the completed tasks of a killed job.
    """

    spark: SparkSession
    root: str

    def append(self, write: Callable[[str], None]) -> None:
        """Call ``write`` with a staging path, then move the staged files into the table."""
        self.recover()
        self._journal.write(lambda entry_dir: write(f"{entry_dir}/files"))

    def recover(self) -> None:
        """Move the remaining staged files of an append that was interrupted while publishing."""
        self._journal.recover()

    @property
    def _journal(self) -> Journal:
        def publish(entry_dir: str) -> None:
            files.move_data(self.spark, f"{entry_dir}/files", self.root)

        return Journal(self.spark, f"{self.root}/_appends", publish)
