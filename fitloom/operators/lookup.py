"""Null-safe left joins against lookup tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from fitloom.operators.salting import salt_skewed_keys
from fitloom.workspace import materialize_and_measure

BROADCAST_SETTING = "spark.fitloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
FIELD_BYTES = 16


@dataclass(frozen=True)
class Lookup:
    """A materialized table with unique keys, flagged as small either by measurement or by construction.

    Small tables use a broadcast join. Large tables use a shuffle join with skewed keys salted.
    """

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        return cls.measured(table)[0]

    @classmethod
    def measured(cls, table: DataFrame, *aggregates: Column) -> tuple["Lookup", list]:
        """Materialize the table and return its lookup with the values of ``aggregates``, computed in the same scan."""
        row_bytes = " + ".join(
            _estimate_bytes_sql(f"`{field.name}`", field.dataType)
            for field in table.schema
        )
        table, (total_bytes, *metrics) = materialize_and_measure(
            table, F.expr(f"sum({row_bytes})"), *aggregates
        )
        threshold = int(
            table.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        return cls(table, (total_bytes or 0) <= threshold), metrics

    def part(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Return a lookup over a subset of rows and columns, which may be broadcastable even if this one is not."""
        return (
            Lookup(transform(self.table), True)
            if self.is_small
            else Lookup.of(transform(self.table))
        )

    def attach(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Left-join the table's non-key columns onto ``df``. They are null for unmatched keys."""
        if self.is_small:
            return _left_join(df, broadcast(self.table), keys)
        df, table, salted_keys = salt_skewed_keys(df, self.table, keys)
        return _left_join(df, table.hint("merge"), salted_keys).drop("_salt")


def join_lookup(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a lookup table that is used only once."""
    return Lookup.of(table).attach(df, keys)


def _left_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    # Spark expands a null-safe comparison into two join keys, so use plain equality if either side is non-nullable.
    non_nullable = {
        field.name
        for df in (left_df, right_df)
        for field in df.schema
        if not field.nullable
    }
    predicates = (
        f"`{key}` {'=' if key in non_nullable else '<=>'} `{alias}`"
        for key, alias in aliases.items()
    )
    join_condition = F.expr(" and ".join(predicates))
    return left_df.join(
        right_df.withColumnsRenamed(aliases), join_condition, "left"
    ).drop(*aliases.values())


def _estimate_bytes_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that conservatively estimates a value's size in a broadcast hash table."""
    match data_type:
        case StringType() | BinaryType():
            size_sql = f"octet_length({expr})"
        case StructType():
            size_sql = " + ".join(
                _estimate_bytes_sql(f"{expr}.`{field.name}`", field.dataType)
                for field in data_type
            )
        case ArrayType(elementType=NumericType()):
            size_sql = f"8L * array_size({expr})"
        case ArrayType(elementType=element):
            size_sql = f"aggregate({expr}, 0L, (so_far, item) -> so_far + {_estimate_bytes_sql('item', element)})"
        case MapType(keyType=key, valueType=item):
            return _estimate_bytes_sql(
                f"map_entries({expr})",
                ArrayType(StructType().add("key", key).add("value", item)),
            )
        case _:
            return f"{FIELD_BYTES}L"
    return f"coalesce({size_sql}, 0L) + {FIELD_BYTES}L"
