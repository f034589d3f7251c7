"""Join helpers: size-checked broadcasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plume import config
from plume.session import checkpoint_root

# Bytes counted per row on top of its fields, for the row header and hash-table entry.
_ROW_OVERHEAD = 16

# Bytes one value of each fixed-width type takes in a broadcast row.
_FIXED_WIDTH = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.FloatType: 4,
    T.DateType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.DecimalType: 16,
}


def _field_bytes(field: T.StructField) -> Column:
    """Bytes one value of a field takes: its length for text, the type's width for fixed types,
    and the length of its JSON text for nested values."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(column), F.lit(0)).cast("long")
    width = _FIXED_WIDTH.get(type(field.dataType))
    if width is not None:
        return F.lit(width).cast("long")
    return F.coalesce(F.octet_length(F.to_json(F.struct(column))), F.lit(0)).cast("long")


def side_size(df: DataFrame) -> tuple[int, int]:
    """Row count and byte size of a table, measured together in one distributed aggregation."""
    row_bytes = F.lit(_ROW_OVERHEAD).cast("long")
    for field in df.schema.fields:
        row_bytes = row_bytes + _field_bytes(field)
    stats = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_bytes), F.lit(0)).alias("bytes")).first()
    return int(stats["rows"]), int(stats["bytes"])


def bounded(
    small: DataFrame,
    max_rows: int | None = None,
    store: bool = True,
    max_bytes: int | None = None,
) -> DataFrame:
    """Broadcast a join side only when its measured rows and bytes are within the limits
    (by default `config.BROADCAST_MAX_ROWS` and `config.BROADCAST_MAX_BYTES`).

    With `store`, the side is first checkpointed to the shared checkpoint folder, so the
    measurement and the join read the same stored rows, the lineage is cut and a lost executor
    does not recompute it; use `store=False` for a plain table scan that is cheap to read twice.
    Above either limit the side is returned as is and the planner shuffles both sides, with
    adaptive execution splitting skewed partitions.
    """
    if store:
        checkpoint_root(small.sparkSession)
        small = small.checkpoint(eager=True)
    max_rows = config.BROADCAST_MAX_ROWS if max_rows is None else max_rows
    max_bytes = config.BROADCAST_MAX_BYTES if max_bytes is None else max_bytes
    rows, size = side_size(small)
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(small)
    return small
