"""Table directory naming and resolution of active commits.

Each write goes to a new directory and is committed once an empty marker file references it:

    <table>/0000000002-3f9a6c1e/part-....parquet
    <table>/_commits/0000000002.0000000002.3f9a6c1e.<label>
"""

from typing import NamedTuple

MARKER_FOLDER = "_commits"


class Commit(NamedTuple):
    """A data directory covering write numbers `first` to `last`. `first` is 0 for an overwrite and 1 for a rewrite."""

    first: int
    last: int
    token: str
    label: str

    @classmethod
    def from_marker(cls, name: str) -> "Commit":
        first, last, token, label = name.split(".", 3)
        return cls(int(first), int(last), token, label)

    @property
    def marker(self) -> str:
        return f"{MARKER_FOLDER}/{self.first:010d}.{self.last:010d}.{self.token}.{self.label}"

    @property
    def folder(self) -> str:
        return f"{self.last:010d}-{self.token}"


def parse_write_number(dir_name: str) -> int | None:
    """Parse the last write number from a directory name, or return None if it is not a data directory."""
    prefix = dir_name.partition("-")[0]
    return int(prefix) if prefix.isdigit() else None


def get_active_commits(commits: list[Commit]) -> list[Commit]:
    """Return the commits not superseded by an overwrite or rewrite, oldest first."""
    active: list[Commit] = []
    for commit in sorted(commits, key=lambda commit: (-commit.last, commit.first)):
        if not active or commit.last < active[-1].first:
            active.append(commit)
    return active[::-1]


def get_commits_since_overwrite(commits: list[Commit]) -> list[Commit]:
    """Return the latest overwrite and all later commits.

    Their rows are still part of the table, either in their own directories or in a rewrite.
    """
    last_overwrite = max(
        (commit.last for commit in commits if not commit.first), default=0
    )
    return [commit for commit in commits if commit.last >= last_overwrite]
