"""Intermediate results, stored in the cluster's shared checkpoint directory so they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, coalesce, col, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NullType,
    StringType,
    StructType,
)

from tickloom.session import is_local_mode
from tickloom.sources.folders import Folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary folder."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = f"{tempfile.gettempdir()}/tickloom-{uuid.uuid4().hex}"
        Folder(spark, checkpoint_dir).make_temporary()
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty subdirectory of the shared checkpoint directory. It is deleted when the application exits."""
    scratch_dir = (
        Folder(spark, get_shared_folder(spark))
        / f"tickloom-{purpose}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary()
    return scratch_dir.path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame and truncate its lineage with a reliable checkpoint, for results that are reused."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join. It is broadcast if it fits the threshold, and shuffled otherwise.

    Either way, skew from a hot key on the other side is handled: Spark splits the skewed partitions of a shuffle join,
    but not if one side is still an aggregation on the join key.
    """
    return broadcast_if_small(materialize(rows))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the rows fit the threshold. Measuring scans them, so they should be cheap to re-read."""
    return broadcast(rows) if fits_broadcast_threshold(rows) else rows


def fits_broadcast_threshold(rows: DataFrame, extra_bytes_per_row: int = 0) -> bool:
    """Whether the measured size of the rows is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark can only estimate the size of an aggregate from that of its input, and would shuffle the large side of a
    join before it finds out that the other is tiny.
    """
    threshold = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return estimate_size_bytes(rows, extra_bytes_per_row) <= _parse_byte_size(threshold)


def estimate_size_bytes(rows: DataFrame, extra_bytes_per_row: int = 0) -> int:
    """Estimate the in-memory size of the rows in bytes, in a single pass."""
    column_sizes = [
        _estimate_column_bytes(col(field.name), field.dataType) for field in rows.schema
    ]
    row_bytes = sum(column_sizes, lit(16 + extra_bytes_per_row).cast("long"))
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def _parse_byte_size(size_string: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgt]?)b?", size_string.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)


def _estimate_column_bytes(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(octet_length(column), lit(0)) + 8
    if isinstance(data_type, ArrayType):
        header_bytes = lit(24).cast("long")
        total_bytes = aggregate(
            column,
            header_bytes,
            lambda acc, element: acc
            + _estimate_column_bytes(element, data_type.elementType),
        )
        return coalesce(total_bytes, header_bytes)
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_column_bytes(column[field.name], field.dataType)
                for field in data_type
            ),
            lit(16),
        )
    if isinstance(data_type, AtomicType | NullType):
        return lit(8)
    raise TypeError(f"Cannot measure a column of type {data_type.simpleString()}.")
