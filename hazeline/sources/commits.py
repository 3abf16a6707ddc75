"""Atomic commits using numbered subdirectories and marker files.

A writer populates a new subdirectory, then adds an empty marker file. Readers skip directories without the marker, so
partial writes are never visible and retries need no deletes or renames. Concurrent writers are not supported.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from hazeline.workspace import escape_glob, resolve_hadoop_path, glob_paths

_COMMIT_MARKER = "_COMMITTED"
_LABEL_PATTERN = re.compile(r"[\w.-]+", re.ASCII)
_COMMIT_NUMBER_DIGITS = 8


class Commit(NamedTuple):
    number: int
    label: str
    path: str


class CommitLog:
    """A commit log stored in a directory on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir.rstrip("/")

    def finished(self, label: str | None = None) -> list[Commit]:
        """Return completed commits, oldest first, optionally filtered by ``label``."""
        return [
            commit
            for commit, _ in self._listed(_COMMIT_MARKER)
            if label in (None, commit.label)
        ]

    def entries(self, prefix: str) -> list[tuple[Commit, str]]:
        """Return ``(commit, name)`` for each entry starting with ``prefix`` in a completed commit, oldest first."""
        completed_commits = set(self.finished())
        return [
            (commit, name)
            for commit, name in self._listed(f"{prefix}*")
            if commit in completed_commits
        ]

    def latest(self, label: str | None = None) -> Commit:
        """Return the latest completed commit, or raise ``FileNotFoundError`` if there is none."""
        completed_commits = self.finished(label)
        if not completed_commits:
            raise FileNotFoundError(f"nothing has been saved under {self._folder}")
        return completed_commits[-1]

    @contextmanager
    def new(self, label: str) -> Iterator[Commit]:
        """Yield a commit with an unused output path, and write its marker if the block exits without an error."""
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        number = max((commit.number for commit, _ in self._listed()), default=-1) + 1
        commit = Commit(
            number, label, f"{self._folder}/{number:0{_COMMIT_NUMBER_DIGITS}d}-{label}"
        )
        yield commit
        file_system, marker_path = resolve_hadoop_path(
            self._spark, f"{commit.path}/{_COMMIT_MARKER}"
        )
        file_system.create(marker_path, False).close()

    def _listed(self, entry_glob: str = "") -> list[tuple[Commit, str]]:
        """List all commits, including incomplete ones, or their entries matching ``entry_glob`` if given."""
        pattern = f"{escape_glob(self._folder)}/{'[0-9]' * _COMMIT_NUMBER_DIGITS}-*/{entry_glob}"
        matches = []
        for path in glob_paths(self._spark, pattern):
            *_, dir_name, entry = (path if entry_glob else f"{path}/").split("/")
            number, _, label = dir_name.partition("-")
            matches.append(
                (Commit(int(number), label, f"{self._folder}/{dir_name}"), entry)
            )
        return sorted(matches)
