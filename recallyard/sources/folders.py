"""Commit staged Parquet output to a table by renaming, so a failed write never corrupts it."""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from recallyard.sources.filesystem import FileSystem

# Spark uses the same UUID in the name of every part file from a single write.
_WRITE_ID = re.compile(r"(?<=^part-\d{5}-)[0-9a-f-]{36}")
_own_write_ids: set[str] = set()


def _parse_write_id(file_name: str) -> str:
    match = _WRITE_ID.search(file_name)
    return match[0] if match else file_name


class TableFolder:
    """A table's directory. Partitions are identified by subdirectory name, or "" if unpartitioned.

    Files removed from the table are deleted only if this process wrote them. All others are moved
    under `retired_dir` for the storage administrator to archive or delete.
    """

    def __init__(
        self,
        fs: FileSystem,
        path: str,
        work_dir: str,
        retired_dir: str,
        partitioned: bool,
    ):
        self.path, self.work = path, work_dir
        self._files = fs
        self._retired = retired_dir
        self._partitioned = partitioned

    def partitions(self, base_path: str | None = None) -> list[str]:
        names = self._files.children(base_path or self.path)
        return names if self._partitioned or not names else [""]

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a new staging path, deleting any uncommitted output on exit."""
        path = f"{self.work}/draft-{uuid4().hex}"
        try:
            yield path
        finally:
            self._files.remove(path)

    def add(self, staging_path: str) -> None:
        """Append the staged files to the table."""
        self._swap_in(staging_path, "adding")

    def overwrite(self, staging_path: str, partitions_to_clear: Iterable[str]) -> None:
        """Overwrite partitions that have staged data and empty any others in `partitions_to_clear`."""
        for partition in set(partitions_to_clear) - set(self.partitions(staging_path)):
            self._files.make_folder(f"{staging_path}/{partition}")
        self._swap_in(staging_path, "replacing")

    def finish(self) -> None:
        """Complete any commit left unfinished by an interrupted writer."""
        for mode in ("adding", "replacing"):
            if self._files.exists(f"{self.work}/{mode}"):
                self._move_in(mode)
                self._set_aside(f"{self.work}/{mode}")

    def drop(self, partition: str) -> None:
        path = f"{self.path}/{partition}"
        write_ids = set(map(_parse_write_id, self._files.children(path)))
        if write_ids and write_ids <= _own_write_ids:
            self._files.remove(path)
        else:
            self._set_aside(path)

    def _set_aside(self, path: str) -> None:
        if self._files.exists(path):
            self._move(
                path,
                f"{self._retired}/{uuid4().hex}/{path.rstrip('/').rpartition('/')[2]}",
            )

    def _swap_in(self, staging_path: str, mode: str) -> None:
        listings = (
            self._files.children(f"{staging_path}/{partition}")
            for partition in self.partitions(staging_path)
        )
        _own_write_ids.update(map(_parse_write_id, next(filter(None, listings), [])))
        self._move(staging_path, f"{self.work}/{mode}")
        self._move_in(mode)
        self._files.remove(f"{self.work}/{mode}")

    def _move_in(self, mode: str) -> None:
        for partition in self.partitions(f"{self.work}/{mode}"):
            source = f"{self.work}/{mode}/{partition}"
            target = f"{self.path}/{partition}"
            file_names = self._files.children(source)
            target_exists = self._files.exists(target)
            if target_exists and mode == "adding":
                for file_name in file_names:
                    self._move(f"{source}/{file_name}", f"{target}/{file_name}")
                continue
            if target_exists:
                self.drop(partition)
            if file_names:
                self._move(source, target)

    def _move(self, source: str, target: str) -> None:
        self._files.make_folder(target.rstrip("/").rpartition("/")[0])
        if not self._files.move(source, target):
            raise OSError(f"Could not move {source} to {target}")
