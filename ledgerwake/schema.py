"""Metadata classes for CDC source tables, and the record schemas they all share."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame

MESSAGE_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, msg_key binary, msg_value binary, "
    "msg_ts timestamp_ntz"
)

# One change event. ``op`` is r (snapshot), c (insert), u (update) or d (delete); ``source_ts_ms``
# is the event time and ``ingested_at`` is the ingestion time.
RAW_SCHEMA = (
    "msg_offset bigint, msg_partition int, op string, after_json string, before_json string, "
    "source_ts_ms bigint, ingested_at timestamp_ntz"
)
RAW_COLUMNS = tuple(column.split()[0] for column in RAW_SCHEMA.split(","))

# Sentinel offset for correction events, which have no topic and take precedence on event-time ties.
CORRECTION_OFFSET = 2**63 - 1

# Sentinel for timestamp columns that default to the write time.
NOW = "now"


class Kind(Enum):
    """The logical type of a source column; the value is its Spark SQL type."""

    ID = "bigint"
    TEXT = "string"
    MONEY = "decimal(14,2)"
    DATE = "date"
    TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A source column with its constraints. ``staged`` controls whether staging exposes it."""

    name: str
    kind: Kind
    max_length: int | None = None
    required: bool = False
    unique: bool = False
    allowed: tuple[str, ...] = ()
    default: str | None = None
    parent: "SourceTable | None" = None
    staged: bool = True


@dataclass(frozen=True)
class SourceTable:
    """A CDC source table. Its first field is the primary key."""

    name: str
    topic_prefix: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def topic(self) -> str:
        return f"{self.topic_prefix}.{self.name}"

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @property
    def attributes(self) -> tuple[str, ...]:
        """The non-key columns exposed in staging."""
        return tuple(field.name for field in self.fields[1:] if field.staged)

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.kind.value}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


# Raw change events, keyed by source table.
RawLogs = Mapping[SourceTable, DataFrame]
