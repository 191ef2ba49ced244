"""Source table specifications. Schemas are always declared, never inferred."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import DecimalType, StructType

# CDC metadata columns, which describe the change event rather than the row data.
CHANGE_COLUMNS = ("seq", "op", "is_delete", "row_kind", "arrived_at", "committed_at")

# Other reserved columns that operators add alongside a table's own columns.
_INTERNAL_COLUMNS = (
    "db_name",
    "table_name",
    "payload",
    "envelope",
    "row_image",
    "image_from",
    "reject_reason",
    "unreadable",
    "before_row",
    "after_row",
    "dim_seq",
    "dim_hit",
)

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z]\w*", re.ASCII)


@dataclass(frozen=True)
class Constraints:
    """Column constraints declared by the source database. Not enforced during decoding."""

    not_null: Sequence[str] = ()
    max_chars: Mapping[str, int] = field(default_factory=dict)
    ranges: Mapping[str, tuple[int, int]] = field(default_factory=dict)


@dataclass(frozen=True)
class TableSpec:
    """A source table definition and the settings for decoding its changes.

    Attributes:
        database: The database name in the log, matched exactly.
        name: The table name in the log, matched exactly.
        schema: The table schema.
        keys: The primary key columns.
        required: Identifier columns that a raw change must contain, or it is rejected. Defaults to
            the primary key; fact tables list their foreign key here.
        defaults: Default values that replace nulls in upserts.
        zone: The time zone of timestamps that the source writes as strings.
        constraints: The source's declared constraints, used for audits.
        binary_decimals: Whether the CDC connector encodes decimals as base64 bytes rather than strings.
    """

    database: str
    name: str
    schema: StructType
    keys: Sequence[str]
    required: Sequence[str] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    zone: str = "UTC"
    constraints: Constraints = field(default_factory=Constraints)
    binary_decimals: bool = False

    def __post_init__(self):
        if not self.keys:
            raise ValueError(f"{self.name} needs a primary key")
        object.__setattr__(self, "required", self.required or self.keys)
        if unknown_columns := sorted(
            {*self.keys, *self.required, *self.defaults} - set(self.columns)
        ):
            raise ValueError(f"{self.name} has no columns {unknown_columns}")
        for column in self.columns:
            if (
                column.lower() in CHANGE_COLUMNS + _INTERNAL_COLUMNS
                or not _IDENTIFIER_PATTERN.fullmatch(column)
            ):
                raise ValueError(
                    f"{self.name}.{column} is a reserved name or not a plain identifier"
                )
            data_type = self.schema[column].dataType
            if (
                self.binary_decimals
                and isinstance(data_type, DecimalType)
                and data_type.precision > 18
            ):
                raise ValueError(
                    f"{self.name}.{column} has over 18 digits, so the capture must write it as text"
                )

    @property
    def columns(self) -> list[str]:
        """All column names, in schema order."""
        return self.schema.fieldNames()

    @property
    def attributes(self) -> list[str]:
        """The non-key column names."""
        return [column for column in self.columns if column not in self.keys]


@dataclass(frozen=True)
class Link:
    """A fact-to-dimension join specification.

    Attributes:
        on: The dimension's join key columns.
        into: The struct column that holds the joined dimension row.
        foreign_keys: The fact columns that reference `on`, if they are named differently.
        spread_by: Fact columns that distinguish rows with the same join key, used to salt a hot key across
            tasks. Defaults to all columns; specifying the fact's primary key avoids reading the rest.
    """

    on: Sequence[str]
    into: str
    foreign_keys: Sequence[str] = ()
    spread_by: Sequence[str] = ()

    def __post_init__(self):
        object.__setattr__(self, "foreign_keys", self.foreign_keys or self.on)
        if not self.on or len(self.foreign_keys) != len(self.on):
            raise ValueError("a link needs one foreign key column for each key column")
