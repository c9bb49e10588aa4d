"""Stateful sliding-window aggregation that stores many symbols per state row.

Spark's built-in windowed aggregation writes, scans and deletes a state row for every symbol and window in a batch,
which dominates the cost of processing a backlog. Here the state holds the panes (partial aggregates per symbol and
slide interval) that open windows still need, serialized per symbol shard and day, so a batch touches a few hundred rows
regardless of its window count. Input panes are serialized the same way, and output windows are returned as arrays per
symbol, because transferring a row costs more than computing it.

A quote counts only toward windows that end after the watermark set by previous batches. Both public functions return
``symbol``, ``window_end``, ``quote_count``, ``avg_price`` and ``price_volatility``.
"""

import sys
from collections.abc import Iterator
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BinaryType, StructField, StructType

from tickloom.functions.clock import (
    DAY,
    to_interval_string,
    to_micros,
    time_bucket_start,
)
from tickloom.functions.prices import finite_or_null, suppress_rounding_error
from tickloom.functions.symbols import symbol_bucket
from tickloom.operators.metrics import Windows, filter_keyed_quotes
from tickloom.schemas import DOUBLE, INT, LONG, TEXT, build_schema

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task loads one day of one shard at a time. Changing the shard count breaks existing checkpoints.
NUM_SHARDS = 128
# Bytes of quotes a task buffers before pre-aggregating, and the maximum number of windows per output row.
_GATHERED_BYTES, _ROW_WINDOWS = 16 * 2**20, 64

_PANES_SCHEMA = build_schema(
    symbol=TEXT, slot=LONG, quote_count=LONG, size=LONG, total=DOUBLE, scatter=DOUBLE
)
_PANES_ARROW_SCHEMA = to_arrow_schema(_PANES_SCHEMA)
_PACKED_PANES_FIELDS = {
    "shard": INT,
    "block": LONG,
    "newest": LONG,
    "panes": BinaryType(),
}
_PACKED_PANES_SCHEMA = StructType(
    [
        StructField(name, data_type, nullable=False)
        for name, data_type in _PACKED_PANES_FIELDS.items()
    ]
)
_PACKED_PANES_ARROW_SCHEMA = to_arrow_schema(_PACKED_PANES_SCHEMA)
_WINDOW_FIELDS = dict(
    slot="long",
    quote_count="long",
    avg_price="double",
    spread="double",
    previous_price="double",
)
_OUTPUT_SCHEMA = ", ".join(
    [
        "symbol string",
        *(f"{name} array<{data_type}>" for name, data_type in _WINDOW_FIELDS.items()),
    ]
)
_STATE_SCHEMA = "closed_until long, panes binary, last_closed binary"


def emit_closed_windows(
    quotes: DataFrame, windows: Windows, lateness: timedelta
) -> DataFrame:
    """Emit each window once, when it closes, provided the previous window contained a quote.

    ``previous_price`` is the previous window's average price at the time it closed.
    """
    return _aggregate_windows_with_state(quotes, windows, lateness, "append")


def emit_updated_windows(
    quotes: DataFrame, windows: Windows, lateness: timedelta
) -> DataFrame:
    """Emit an open window in every batch that adds a quote to it, for a sink in update mode."""
    return _aggregate_windows_with_state(quotes, windows, lateness, "update").drop(
        "previous_price"
    )


def _aggregate_windows_with_state(
    quotes: DataFrame, windows: Windows, lateness: timedelta, mode: str
) -> DataFrame:
    """Aggregate quotes into sliding windows, with state keyed by shard and block of slots.

    A window is identified by its last ``slot``. The trailing panes of each block are replicated to the next block.
    """
    length = windows.overlap
    slide_micros = to_micros(windows.slide)
    block_size = max(DAY // windows.slide, length)

    def update_state(
        key: tuple, input_pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        closed_until = state.getCurrentWatermarkMs() * 1000 // slide_micros
        prev_closed_until = closed_until
        panes = _PANES_ARROW_SCHEMA.empty_table()
        last_closed = _PANES_ARROW_SCHEMA.empty_table()
        if state.exists:
            prev_closed_until, panes, last_closed = state.get[0], *map(
                _deserialize_table, state.get[1:]
            )
        new_panes = [
            _deserialize_table(packed) for pdf in input_pdfs for packed in pdf["panes"]
        ]
        output = None
        if mode == "append" and prev_closed_until < closed_until:
            closed_windows = _filter_slot_range(
                _merge_panes_into_windows(panes, length),
                prev_closed_until,
                closed_until,
            )
            output = _compute_stats_with_previous(
                _merge_panes_into_windows(
                    pa.concat_tables([last_closed, closed_windows])
                )
            )
            last_closed = _filter_slot_range(closed_windows, closed_until - 1)
        if mode == "update" and new_panes:
            updated_windows = _merge_panes_into_windows(
                pa.concat_tables([panes, *new_panes]), length, known=len(panes)
            )
            output = _compute_price_stats(
                _filter_slot_range(updated_windows, closed_until)
            )

        panes = _merge_panes_into_windows(
            _filter_slot_range(
                pa.concat_tables([panes, *new_panes]), closed_until - length + 1
            )
        )
        if len(panes) or len(last_closed):
            state.update(
                (closed_until, _serialize_table(panes), _serialize_table(last_closed))
            )
            next_end = max(closed_until, pc.min(panes["slot"]).as_py() or 0) + 1
            state.setTimeoutTimestamp(max((next_end * slide_micros - 1) // 1000, 1))
        elif state.exists:
            state.remove()
        if output is not None:
            yield from _collect_by_symbol(
                _filter_slot_range(
                    output, key[1] * block_size, (key[1] + 1) * block_size
                )
            )

    packed_panes = _build_packed_panes(quotes, windows, block_size).withColumn(
        "polled_at", timestamp_micros("newest")
    )
    watermarked = packed_panes.withWatermark("polled_at", to_interval_string(lateness))
    # Spark drops rows behind the watermark even if some of their windows are open, but keeps rows with a null event time.
    null_event_time = (
        lit(None)
        .cast("timestamp")
        .alias("polled_at", metadata=watermarked.schema["polled_at"].metadata)
    )
    return (
        watermarked.select("shard", "block", "panes", null_event_time)
        .groupBy("shard", "block")
        .applyInPandasWithState(
            update_state,
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            mode,
            GroupStateTimeout.EventTimeTimeout,
        )
        .select("symbol", inline(arrays_zip(*_WINDOW_FIELDS)))
        .select(
            "symbol",
            time_bucket_start(col("slot") + 1, windows.slide).alias("window_end"),
            "quote_count",
            "avg_price",
            suppress_rounding_error(col("spread"), col("avg_price")).alias(
                "price_volatility"
            ),
            "previous_price",
        )
    )


def _build_packed_panes(
    quotes: DataFrame, windows: Windows, block_size: int
) -> DataFrame:
    """Pre-aggregate quotes into panes before the shuffle to avoid hot-symbol skew, and serialize them by shard and block."""
    length = windows.overlap
    slide_micros = to_micros(windows.slide)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for price_points in _coalesce_batches(batches):
            panes = _aggregate_into_panes(
                price_points.append_column(
                    "slot", pa.array(price_points["time"].to_numpy() // slide_micros)
                )
            )
            slots = panes["slot"].to_numpy()
            pane_blocks = slots // block_size
            replicated_indices = np.flatnonzero(
                (slots + length) // block_size > pane_blocks
            )
            row_indices = np.concatenate([np.arange(len(panes)), replicated_indices])
            keys = (
                np.concatenate([pane_blocks, pane_blocks[replicated_indices] + 1])
                * NUM_SHARDS
                + panes["shard"].to_numpy()[row_indices]
            )
            order = np.argsort(keys, kind="stable")
            keys, panes = keys[order], panes.take(row_indices[order])
            group_starts = np.flatnonzero(np.r_[True, np.diff(keys) != 0])
            blocks, shards = np.divmod(keys[group_starts], NUM_SHARDS)
            max_event_times, payload = np.maximum.reduceat(
                panes["newest"].to_numpy(), group_starts
            ), panes.select(_PANES_SCHEMA.names)
            packed = [
                _serialize_table(payload[start:end])
                for start, end in pairwise([*group_starts, len(keys)])
            ]
            yield pa.record_batch(
                [shards, blocks, max_event_times, packed],
                schema=_PACKED_PANES_ARROW_SCHEMA,
            )

    price_points = filter_keyed_quotes(quotes).select(
        "symbol",
        symbol_bucket("symbol", NUM_SHARDS).alias("shard"),
        unix_micros("polled_at").alias("time"),
        finite_or_null("close_price").alias("price"),
    )
    return price_points.mapInArrow(aggregate_partition, _PACKED_PANES_SCHEMA)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _GATHERED_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _aggregate_into_panes(price_points: pa.Table) -> pa.Table:
    """Aggregate prices into panes, with each pane's ``shard`` and maximum event time (``newest``).

    If all prices in a pane are equal, the total is computed by multiplication to avoid accumulating rounding error.
    """
    price_aggs = [
        ("price", name) for name in ("count", "sum", "variance", "min", "max")
    ]
    grouped = price_points.group_by(["symbol", "slot", "shard"], use_threads=False)
    aggregated = grouped.aggregate([("time", "count"), ("time", "max"), *price_aggs])
    price_count, total, variance, min_price, max_price = (
        aggregated[f"price_{name}"].to_numpy() for _, name in price_aggs
    )
    with np.errstate(all="ignore"):
        total = np.select(
            [min_price < max_price, price_count > 0],
            [total, min_price * price_count],
            0.0,
        )
        sum_sq_dev = np.where(min_price < max_price, variance * price_count, 0.0)
    pane_columns = [
        aggregated["symbol"],
        aggregated["slot"],
        aggregated["time_count"],
        price_count,
        total,
        sum_sq_dev,
    ]
    return pa.table(
        [*pane_columns, aggregated["shard"], aggregated["time_max"]],
        [*_PANES_SCHEMA.names, "shard", "newest"],
    )


def _merge_panes_into_windows(
    panes: pa.Table, length: int = 1, known: int = 0
) -> pa.Table:
    """Merge panes into windows by symbol and slot, skipping windows whose panes are all in the first ``known`` rows."""
    if not len(panes):
        return panes
    symbols = panes["symbol"].combine_chunks()
    slots = panes["slot"].to_numpy()
    symbol_codes = symbols.dictionary_encode().indices.to_numpy()
    order = np.lexsort((slots, symbol_codes))
    steps = np.where(
        np.diff(symbol_codes[order]) == 0,
        np.minimum(np.diff(slots[order]), length),
        length,
    )
    window_indices = (
        np.concatenate([[0], np.cumsum(steps)])[:, None] + np.arange(length)
    ).ravel()
    pane_indices = np.repeat(order, length)
    quote_count, price_count, total, sum_sq_dev = (
        panes[name].to_numpy()[pane_indices] for name in _PANES_SCHEMA.names[2:]
    )
    window_quote_counts, window_price_counts, window_totals = (
        np.bincount(window_indices, values)
        for values in (quote_count, price_count, total)
    )
    with np.errstate(all="ignore"):
        between_pane_sq_dev = np.where(
            price_count > 0,
            price_count
            * (
                total / price_count
                - (window_totals / window_price_counts)[window_indices]
            )
            ** 2,
            0.0,
        )
    member_indices = np.full(len(window_quote_counts), -1)
    member_indices[window_indices[pane_indices >= known]] = np.flatnonzero(
        pane_indices >= known
    )
    has_new_pane = member_indices >= 0
    source_indices = pane_indices[member_indices[has_new_pane]]
    slot_offsets = member_indices[has_new_pane] % length
    aggregates = (
        window_quote_counts.astype("int64"),
        window_price_counts.astype("int64"),
        window_totals,
        np.bincount(window_indices, sum_sq_dev + between_pane_sq_dev),
    )
    return pa.table(
        [
            symbols.take(source_indices),
            slots[source_indices] + slot_offsets,
            *(values[has_new_pane] for values in aggregates),
        ],
        _PANES_ARROW_SCHEMA,
    )


def _compute_price_stats(window_aggs: pa.Table) -> pa.Table:
    """Compute each window's mean price and sample standard deviation.

    ``previous_price`` comes from the preceding row, regardless of that row's symbol or slot.
    """
    price_count, total, sum_sq_dev = (
        window_aggs[name].to_numpy() for name in ("size", "total", "scatter")
    )
    with np.errstate(all="ignore"):
        mean = total / price_count
        stddev = np.where(price_count > 1, np.sqrt(sum_sq_dev / (price_count - 1)), 0.0)
    return pa.table(
        [*window_aggs.columns[:3], mean, stddev, np.roll(mean, 1)],
        ["symbol", *_WINDOW_FIELDS],
    )


def _compute_stats_with_previous(window_aggs: pa.Table) -> pa.Table:
    is_consecutive = _matches_previous_symbol(window_aggs) & (
        np.diff(window_aggs["slot"].to_numpy()) == 1
    )
    return _compute_price_stats(window_aggs).take(1 + np.flatnonzero(is_consecutive))


def _collect_by_symbol(prices: pa.Table) -> Iterator[pd.DataFrame]:
    """Collect each symbol's windows into list columns, up to `_ROW_WINDOWS` per row. Spark reads NaN in them as null."""
    for batch in filter(len, prices.to_batches(1024 * _ROW_WINDOWS)):
        chunk_starts = np.flatnonzero(
            np.r_[True, ~_matches_previous_symbol(batch)]
            | (np.arange(len(batch)) % _ROW_WINDOWS == 0)
        )
        chunks = [
            slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(batch)])
        ]
        values = {name: batch[name].to_numpy().tolist() for name in _WINDOW_FIELDS}
        list_columns = {
            name: [column[chunk] for chunk in chunks] for name, column in values.items()
        }
        yield pd.DataFrame(
            {"symbol": batch["symbol"].take(chunk_starts).to_pylist(), **list_columns},
            dtype=object,
        )


def _matches_previous_symbol(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return whether each row after the first has the same symbol as the preceding row."""
    return np.asarray(pc.equal(rows["symbol"][1:], rows["symbol"][:-1]), dtype=bool)


def _filter_slot_range(rows: pa.Table, first: int, end: int = sys.maxsize) -> pa.Table:
    slots = rows["slot"].to_numpy()
    return rows.filter(pa.array((slots >= first) & (slots < end)))


def _serialize_table(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_table(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        bytes(packed), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
