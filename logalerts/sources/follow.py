"""Following growing log files as a stream.

Spark's file source never sees bytes appended to a file it has already
read, so live logs need their own source.  ``GrowingLinesSource`` (format
``growing_lines``) watches every file under a root laid out as
``<root>/agent_id=<agent>/<path of the file on the host>`` on storage that
all nodes mount, and emits each complete line once:

* the stream offset holds, per file, the byte position after the last
  complete line, the file's identity (device and inode) and its first bytes;
* the driver only lists files and plans byte ranges that end on a newline;
  executors read the ranges, a task taking up to ``chunk_bytes`` (large
  appends are cut into several tasks, small ones share one);
* a half-written line waits until its newline arrives;
* lines are read from the file that they were planned for, also when it was
  renamed meanwhile, and a file missing from a few listings goes on where it was;
* a file that shrank, was replaced (new inode) or whose first bytes changed
  is read again from byte 0;
* ``start="latest"`` skips what the files hold when the stream first starts,
  ``"earliest"`` reads it.

Offsets live in the query's checkpoint, so a restarted query resumes where
the last committed batch ended and a replayed batch reads the same bytes.
"""

from __future__ import annotations

import itertools
import os
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "agent_id string, source_file string, line string, byte_offset bigint"
HEAD_BYTES = 64
DEFAULT_CHUNK = 16 * 1024 * 1024
_SCAN_BLOCK = 64 * 1024
# Listings that a file may be missing from before it is forgotten.
MISSING_LISTINGS = 600


@dataclass
class ByteRange:
    path: str
    agent_id: str
    source_file: str
    start: int
    end: int
    first: bool
    inode: int


@dataclass
class RangeBatch(InputPartition):
    """Byte ranges read by one task: many small appends share a task."""

    ranges: list


def _agent_and_source(root: str, path: str) -> tuple[str, str] | None:
    rel = os.path.relpath(path, root).split(os.sep)
    if len(rel) < 2 or not rel[0].startswith("agent_id="):
        return None
    return rel[0][len("agent_id="):], "/" + "/".join(rel[1:])


def posix_path(path: str) -> str:
    """The mounted-filesystem path behind ``path``, which may be a ``file:`` URI."""
    if path.startswith("file://"):
        path = path[len("file://"):]
    elif path.startswith("file:"):
        path = path[len("file:"):]
    elif "://" in path:
        raise ValueError(f"followed files must be on a mounted file system, not at {path}")
    return os.path.abspath(path)


def _bytes_before(handle, pos: int) -> str:
    """Up to HEAD_BYTES bytes that end at ``pos``."""
    start = max(0, pos - HEAD_BYTES)
    handle.seek(start)
    return handle.read(pos - start).hex()


def _open_file(path: str, inode: int, root: str):
    """Open the file with this inode, which lay at ``path`` when it was listed."""
    folder = os.path.dirname(path)
    beside = (os.path.join(folder, name) for name in sorted(os.listdir(folder))) if os.path.isdir(folder) else ()
    everywhere = (os.path.join(top, name) for top, _, names in os.walk(root) for name in names)
    for found in itertools.chain([path], beside, everywhere):
        try:
            if os.stat(found).st_ino != inode:
                continue
            handle = open(found, "rb")
        except (FileNotFoundError, IsADirectoryError):
            continue
        if os.fstat(handle.fileno()).st_ino == inode:
            return handle
        handle.close()
    raise FileNotFoundError(f"{path} was deleted before its last lines were read")


def _last_line_end(handle, size: int, floor: int) -> int:
    """Position just after the last LF at or after ``floor``; ``floor`` if none."""
    pos = size
    while pos > floor:
        lo = max(floor, pos - _SCAN_BLOCK)
        handle.seek(lo)
        block = handle.read(pos - lo)
        idx = block.rfind(b"\n")
        if idx >= 0:
            return lo + idx + 1
        pos = lo
    return floor


class GrowingLinesReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.root = posix_path(options["path"])
        self.start = options.get("start", "latest")
        self.chunk = int(options.get("chunk_bytes", DEFAULT_CHUNK))
        self._planned: dict = {}

    def _files(self):
        for dirpath, dirnames, filenames in os.walk(self.root):
            dirnames.sort()
            for name in sorted(filenames):
                path = os.path.join(dirpath, name)
                if _agent_and_source(self.root, path) is not None:
                    yield path

    @staticmethod
    def _by_identity(files: dict) -> dict:
        """Entries by device and inode, which a renamed file keeps."""
        return {(e["dev"], e["ino"]): e for e in files.values()}

    @staticmethod
    def _continues(old: dict | None, handle, size: int) -> bool:
        """Not shorter, and the same bytes at the start and before old["pos"]: safe to continue there."""
        if old is None or size < old["pos"]:
            return False
        return all(_bytes_before(handle, at) == old[name] for name, at in (
            ("head", min(old["pos"], HEAD_BYTES)), ("tail", old["pos"])))

    def _snapshot(self) -> dict:
        files, known = {}, self._by_identity(self._planned)
        for path in self._files():
            try:
                st = os.stat(path)
                entry = {"ino": st.st_ino, "dev": st.st_dev, "size": st.st_size, "changed": st.st_mtime_ns}
                prev = known.get((st.st_dev, st.st_ino))
                if prev is not None and all(prev[k] == v for k, v in entry.items()):
                    files[path] = {k: v for k, v in prev.items() if k != "missing"}
                    continue
                with open(path, "rb") as handle:
                    floor = prev["pos"] if self._continues(prev, handle, st.st_size) else 0
                    pos = _last_line_end(handle, st.st_size, floor)
                    entry |= {"pos": pos, "head": _bytes_before(handle, min(pos, HEAD_BYTES)), "tail": _bytes_before(handle, pos)}
            except FileNotFoundError:
                continue
            files[path] = entry
        here = self._by_identity(files)
        for path, entry in self._planned.items():
            missing = entry.get("missing", 0) + 1
            if (entry["dev"], entry["ino"]) not in here and path not in files and missing <= MISSING_LISTINGS:
                files[path] = entry | {"missing": missing}
        self._planned = files
        return files

    def initialOffset(self) -> dict:
        if self.start == "latest":
            return {"files": self._snapshot()}
        return {"files": {}}

    def latestOffset(self) -> dict:
        return {"files": self._snapshot()}

    def partitions(self, start: dict, end: dict):
        before = self._by_identity(start.get("files", {}))
        parts = []
        for path, new in sorted(end.get("files", {}).items()):
            old, hi = before.get((new["dev"], new["ino"])), new["pos"]
            if old == new or "missing" in new:
                continue
            with _open_file(path, new["ino"], self.root) as handle:
                lo = old["pos"] if self._continues(old, handle, new["size"]) else 0
            if hi <= lo:
                continue
            agent_id, source_file = _agent_and_source(self.root, path)
            pos = lo
            while pos < hi:
                stop = min(hi, pos + self.chunk)
                parts.append(ByteRange(path, agent_id, source_file, pos, stop, pos == lo, new["ino"]))
                pos = stop
        return self._pack(parts)

    def _pack(self, ranges: list) -> list:
        """Group ranges, in order, into tasks of up to ``chunk_bytes`` each."""
        batches, current, size = [], [], 0
        for r in ranges:
            if current and size + (r.end - r.start) > self.chunk:
                batches.append(RangeBatch(current))
                current, size = [], 0
            current.append(r)
            size += r.end - r.start
        if current:
            batches.append(RangeBatch(current))
        return batches

    def read(self, partition: RangeBatch):
        for byte_range in partition.ranges:
            yield from self._read_range(byte_range)

    def _read_range(self, partition: ByteRange):
        # A line belongs to the chunk it starts in: skip a partial first line
        # unless the chunk starts a range, and finish the last line past the end.
        with _open_file(partition.path, partition.inode, self.root) as handle:
            pos = partition.start
            handle.seek(pos)
            if not partition.first:
                handle.seek(pos - 1)
                if handle.read(1) != b"\n":
                    pos += len(handle.readline())
            while pos < partition.end:
                raw = handle.readline()
                if not raw:
                    break
                offset = pos
                pos += len(raw)
                text = raw[:-1] if raw.endswith(b"\n") else raw
                if text:
                    yield (partition.agent_id, partition.source_file,
                           text.decode("utf-8", errors="replace"), offset)

    def commit(self, end: dict) -> None:
        return None


class GrowingLinesSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "growing_lines"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return GrowingLinesReader(self.options)


def follow_logs(spark, root: str, start: str = "latest", chunk_bytes: int | None = None):
    """Stream of (agent_id, source_file, line, byte_offset) for lines appended under ``root``."""
    import sys

    from logalerts.session import send_code_by_value

    send_code_by_value(sys.modules[__name__])
    spark.dataSource.register(GrowingLinesSource)
    reader = spark.readStream.format("growing_lines").option("path", root).option("start", start)
    if chunk_bytes:
        reader = reader.option("chunk_bytes", str(chunk_bytes))
    return reader.load()
