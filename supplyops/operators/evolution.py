"""Schema evolution: keep a stored table's schema in sync with the model that populates it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

_INTEGERS = [ByteType(), ShortType(), IntegerType(), LongType()]


@dataclass(frozen=True)
class SchemaChanges:
    """Differences between a model's schema and the stored schema, with columns matched by name."""

    added: tuple[str, ...]
    dropped: tuple[str, ...]
    widened: tuple[str, ...]
    converted: tuple[str, ...]

    @classmethod
    def between(
        cls, stored_schema: StructType, model_schema: StructType
    ) -> "SchemaChanges":
        old_types = {field.name: field.dataType for field in stored_schema.toNullable()}
        new_types = {field.name: field.dataType for field in model_schema.toNullable()}
        changed_cols = [
            name
            for name in new_types
            if name in old_types and old_types[name] != new_types[name]
        ]
        return cls(
            added=tuple(name for name in new_types if name not in old_types),
            dropped=tuple(name for name in old_types if name not in new_types),
            widened=tuple(
                name
                for name in changed_cols
                if _can_widen(old_types[name], new_types[name])
            ),
            converted=tuple(
                name
                for name in changed_cols
                if not _can_widen(old_types[name], new_types[name])
            ),
        )

    def __bool__(self) -> bool:
        return bool(self.added or self.dropped or self.widened or self.converted)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with null."""
    existing_cols = set(df.columns)
    return df.select(
        *(
            (col(field.name) if field.name in existing_cols else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def _can_widen(old: DataType, new: DataType) -> bool:
    """Return whether the Parquet reader can read values stored as type ``old`` as type ``new``."""
    if old in _INTEGERS and new in _INTEGERS:
        return _INTEGERS.index(old) < _INTEGERS.index(new)
    if isinstance(old, DecimalType) and isinstance(new, DecimalType):
        return (
            new.scale >= old.scale
            and new.precision - new.scale >= old.precision - old.scale
        )
    return old == FloatType() and new == DoubleType()
