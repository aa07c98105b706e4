"""Schema and metadata types for warehouse tables."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

MONEY = "decimal(23,8)"
# Sized so that MONEY * RATE fits Spark's 38-digit decimal precision and the product is exact.
RATE = "decimal(14,8)"
TOTAL = "decimal(38,8)"


@dataclass(frozen=True)
class Field:
    """A column definition. `required` and `max_length` are enforced on rows ingested from external sources."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None

    @property
    def is_numeric(self) -> bool:
        return self.type.startswith(("int", "bigint", "decimal", "double"))


@dataclass(frozen=True)
class ValidityColumns:
    """The entity key and validity period columns of a versioned table. Both bounds are inclusive.

    A version with a null end date is open-ended if `null_end_is_open` is set; otherwise it is never valid.
    """

    entity: str
    start: str
    end: str
    null_end_is_open: bool = False


@dataclass(frozen=True)
class Table:
    """A table's schema and logical key. If `day_column` is set, the table is partitioned by day."""

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    day_column: str | None = None
    validity: ValidityColumns | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def process_name(self) -> str:
        """The name under which writes to this table appear in the run log."""
        return f"{self.layer}.{self.name}".upper()

    @property
    def has_enforced_key(self) -> bool:
        """Whether the source system enforces the key. A key with nullable columns is treated as unenforced."""
        return bool(self.key) and all(
            field.required for field in self.fields if field.name in self.key
        )

    def clone(self, name: str, columns: Collection[str] | None = None) -> Table:
        """Copy this definition under a new name, without key or partitioning and optionally limited to `columns`."""
        selected_fields = tuple(
            field for field in self.fields if columns is None or field.name in columns
        )
        return replace(self, name=name, fields=selected_fields, key=(), day_column=None)


def fields(
    type_name: str, *names: str, required: bool = False, max_length: int | None = None
) -> tuple[Field, ...]:
    """Define multiple columns with the same type and constraints."""
    return tuple(Field(name, type_name, required, max_length) for name in names)
