"""Versioned Parquet tables with atomic commits and idempotent writes."""

import json
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeflow.storage.files import Folder

# Directory names end with the part number. Spark readers ignore names that start with an underscore.
_VISIBLE = "table_version="
_REPLACED = "_replaced-"
_DRAFT = "_draft-"
_PART_NUMBER_DIGITS = 9
_COMMIT_MARKER = "_COMMIT"


@dataclass(frozen=True)
class _Version:
    """Table metadata after a write, stored in that part's commit marker. `live` holds ranges of part numbers."""

    number: int
    tag: str | None
    live: list[list[int]]
    schema: dict

    @property
    def parts(self) -> list[int]:
        """The part numbers in this version, oldest first."""
        return [part for first, last in self.live for part in range(first, last + 1)]

    def is_tagged(self, tag: str | None) -> bool:
        """Return whether this version was committed by the batch identified by `tag`."""
        return tag is not None and self.tag == tag


class VersionedTable:
    """A directory of numbered Parquet parts with a single writer and any number of readers.

    Each write is staged in a hidden draft directory and committed as the next part with a single rename.
    Replaced parts are hidden just before the rename, so any batch or streaming Parquet reader sees only
    complete, current parts.

    A write can have a tag, such as a micro-batch identifier. The write is skipped if the latest commit
    has the same tag, and `read(before=tag)` excludes that commit, so a replayed batch reads the same
    input and leaves the table unchanged.

    Replaced parts written by this instance are deleted after `retention`; `unused_parts` lists the rest
    for the table's owner to clean up. For state that a job reads while overwriting it, disable
    `hide_replaced` so that no files are moved. The table must then be read through this class.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        retention: timedelta = timedelta(hours=6),
        hide_replaced: bool = True,
        write_options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = list(partition_by)
        self._retention = retention
        self._hide_replaced = hide_replaced
        self._write_options = write_options or {}
        self._replaced_at: dict[int, float] = {}
        self._last_written: _Version | None = None

    def exists(self, before: str | None = None) -> bool:
        """Return whether the table has any commits, excluding the latest if it is tagged `before`."""
        return self._head(before) is not None

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current rows, excluding the latest commit if it is tagged `before`."""
        return self.read_parts(self.live_parts(before))

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append `df`, which must match the table's column names and types."""
        head = self._head()
        if head and {
            (f.name, f.dataType.simpleString())
            for f in StructType.fromJson(head.schema)
        } != set(df.dtypes):
            raise ValueError(
                f"{self._folder.path} holds other columns than {df.schema.simpleString()}"
            )
        self.replace(df, tag, keep_parts=len(head.parts) if head else 0)

    def replace(
        self,
        df: DataFrame,
        tag: str | None = None,
        keep_parts: int = 0,
        unless: Callable[[DataFrame], bool] | None = None,
    ) -> None:
        """Overwrite the table with `df`, retaining the oldest `keep_parts` parts.

        If the table exists, `unless` is called with the staged data and can return True to abort the write.
        """
        head = self._head()
        if head and head.is_tagged(tag):
            return
        parts, part_number = (head.parts, head.number + 1) if head else ([], 1)
        self._show(parts)
        self._expire()
        draft_dir = self._write_draft(df, part_number)
        if (
            head
            and unless
            and unless(
                self._spark.read.schema(df.schema).parquet(self._folder / draft_dir)
            )
        ):
            self._folder.discard(draft_dir)
            return
        version = _Version(
            part_number,
            tag,
            _to_ranges([*parts[:keep_parts], part_number]),
            df.schema.jsonValue(),
        )
        self._commit(draft_dir, version, replaced=parts[keep_parts:])

    def live_parts(self, before: str | None = None) -> list[int]:
        """Return the current part numbers, oldest first. A single commit marker lists them all."""
        return head.parts if (head := self._head(before)) else []

    def read_parts(self, parts: Sequence[int]) -> DataFrame:
        """Read the given parts, which must belong to the same version."""
        if not parts:
            raise FileNotFoundError(f"nothing has been written to {self._folder.path}")
        schema = StructType.fromJson(self._load(parts[-1]).schema)
        if self._is_hidden(parts[-1]):
            latest_df = self._spark.read.schema(schema).parquet(
                self._folder / self._locate(parts[-1])
            )
            return (
                latest_df.unionByName(self.read_parts(parts[:-1]))
                if parts[:-1]
                else latest_df
            ).select(schema.names)
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        return reader.parquet(
            *(self._folder / _name(_VISIBLE, part) for part in parts)
        ).select(schema.names)

    def size_of(self, part: int) -> int:
        """Return the size of a part in bytes."""
        return self._folder.size(self._locate(part))

    def unused_parts(self) -> list[str]:
        """Return the paths of replaced parts and failed writes not needed by new readers or a replayed batch."""
        if not (head := self._head()):
            return []
        referenced = {
            self._locate(part) for part in head.parts + self.live_parts(before=head.tag)
        }
        names = (
            path.rsplit("/", 1)[1]
            for path in self._folder.glob(f"{{{_VISIBLE},{_REPLACED},{_DRAFT}}}*")
        )
        return [
            self._folder / name
            for name in names
            if name not in referenced and _parse_part_number(name) <= head.number
        ]

    def _write_draft(self, df: DataFrame, part_number: int) -> str:
        draft_dir = _name(f"{_DRAFT}{uuid4().hex}-", part_number)
        # Rebalancing avoids small files while still splitting large partitions across tasks.
        output_df = (
            df.hint("rebalance", *self._partition_by) if self._partition_by else df
        )
        writer = (
            output_df.write.mode("append")
            .options(**self._write_options)
            .partitionBy(*self._partition_by)
        )
        writer.parquet(self._folder.create(draft_dir))
        return draft_dir

    def _commit(
        self, draft_dir: str, version: _Version, replaced: Sequence[int]
    ) -> None:
        self._folder.write_text(
            f"{draft_dir}/{_COMMIT_MARKER}", json.dumps(asdict(version))
        )
        try:
            # Hide parts newest first, so a visible part implies that all older parts of its version are visible.
            for part in reversed(replaced if self._hide_replaced else ()):
                self._folder.move(_name(_VISIBLE, part), _name(_REPLACED, part))
            self._folder.move(draft_dir, _name(_VISIBLE, version.number))
        except Exception:
            self._show(self.live_parts())
            raise
        self._last_written = version
        self._replaced_at |= {
            part: time.monotonic()
            for part in replaced
            if self._folder.created(self._locate(part))
        }

    def _show(self, parts: Sequence[int]) -> None:
        """Restore live parts left hidden by an interrupted overwrite."""
        if parts and self._is_hidden(parts[-1]):
            for part in filter(self._is_hidden, parts):
                self._folder.move(_name(_REPLACED, part), _name(_VISIBLE, part))

    def _expire(self) -> None:
        for part, replaced_at in list(self._replaced_at.items()):
            if time.monotonic() - replaced_at >= self._retention.total_seconds():
                self._folder.discard(self._locate(part))
                del self._replaced_at[part]

    def _head(self, before: str | None = None) -> _Version | None:
        # The writer can usually reuse its last commit, which avoids listing an ever-growing directory.
        head = self._last_written
        if head is None or self._folder.has(self._locate(head.number + 1)):
            latest_parts = [
                _parse_part_number(name)
                for prefix in (_VISIBLE, _REPLACED)
                if (name := self._folder.last(f"{prefix}*"))
            ]
            head = self._load(max(latest_parts)) if latest_parts else None
        if head and head.is_tagged(before):
            return self._load(head.number - 1) if head.number > 1 else None
        return head

    def _load(self, part: int) -> _Version:
        return _Version(
            **json.loads(
                self._folder.read_text(f"{self._locate(part)}/{_COMMIT_MARKER}")
            )
        )

    def _locate(self, part: int) -> str:
        return _name(_REPLACED if self._is_hidden(part) else _VISIBLE, part)

    def _is_hidden(self, part: int) -> bool:
        return self._hide_replaced and self._folder.has(_name(_REPLACED, part))


def _name(prefix: str, part: int) -> str:
    return f"{prefix}{part:0{_PART_NUMBER_DIGITS}d}"


def _parse_part_number(name: str) -> int:
    return int(name[-_PART_NUMBER_DIGITS:])


def _to_ranges(parts: Sequence[int]) -> list[list[int]]:
    ranges: list[list[int]] = []
    for part in parts:
        if ranges and ranges[-1][1] == part - 1:
            ranges[-1][1] = part
        else:
            ranges.append([part, part])
    return ranges
