"""The site depletion rate on a stream, carried across micro-batches.

A ``lag`` is not available on streams, so each site keeps state: its last
emitted value and the rows that are not yet final. Rows become final by whole
days, once the watermark (the largest event time seen, less the delay) has
passed the end of their day: the series is ordered by ``local_time`` as text,
which agrees with time between days but not always within one. Final rows are emitted in
(local_time, id) order, each differenced against its predecessor, and the
last value is kept for the next batch. An event-time timeout wakes quiet
sites when the watermark passes their pending rows. Rows that arrive
strictly behind the watermark are dropped, since rows around them may
already be final.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from terroir.functions.parsing import MICROS_PER_DAY, numeric_value
from terroir.operators.envelope import flatten_envelope
from terroir.sources.messages import read_message_stream
from terroir.streaming.common import start_file_sink, start_with_state_partitions
from terroir.streaming.jobs import event_time_columns

OUTPUT_SCHEMA = (
    "id string, site_id string, local_time string, soil_value string, soil_moisture_depletion_rate double"
)
STATE_SCHEMA = "has_last boolean, last_v double, pending string"
_PENDING = ["local_time", "id", "soil_value", "v", "wall_micros"]
_ORDER = ["local_time", "id", "soil_value"]


def _advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    site = key[0]
    if state.exists:
        has_last, last_v, pending_json = state.get
        pending = pd.DataFrame(json.loads(pending_json), columns=_PENDING)
    else:
        has_last, last_v, pending = False, None, pd.DataFrame(columns=_PENDING)
    watermark_ms = state.getCurrentWatermarkMs()
    watermark_us = watermark_ms * 1000
    if not state.hasTimedOut:
        # Rows strictly behind the watermark arrived too late: the rows
        # around them may already be final, so they are dropped.
        new = [b[_PENDING] for b in batches if len(b)]
        new = [b[b["wall_micros"] >= watermark_us] if watermark_ms > 0 else b for b in new]
        new = [b for b in new if len(b)]
        if new:
            pending = pd.concat([pending, *new], ignore_index=True) if len(pending) else pd.concat(new, ignore_index=True)
    pending["wall_micros"] = pending["wall_micros"].astype("int64")
    pending["v"] = pending["v"].astype("float64")

    # A day is final once the watermark has passed its end: every row still
    # to be accepted belongs to a later day, so none can precede it.
    day_end = (pending["wall_micros"] // MICROS_PER_DAY + 1) * MICROS_PER_DAY
    final = day_end <= watermark_us
    ready = pending[final].sort_values(_ORDER, na_position="first", kind="stable")
    rest = pending[~final]

    out = None
    if len(ready):
        v = ready["v"].to_numpy(dtype="float64")
        first = (np.nan if last_v is None else last_v) if has_last else 0.0
        prev = np.concatenate([[first], v[:-1]])
        out = pd.DataFrame(
            {
                "id": ready["id"].to_numpy(),
                "site_id": site,
                "local_time": ready["local_time"].to_numpy(),
                "soil_value": ready["soil_value"].to_numpy(),
                "soil_moisture_depletion_rate": v - prev,
            }
        )
        has_last, last_v = True, (None if np.isnan(v[-1]) else float(v[-1]))

    rest_json = json.dumps(
        {c: [None if (isinstance(x, float) and np.isnan(x)) else x for x in rest[c].tolist()] for c in _PENDING}
    )
    state.update((bool(has_last), last_v, rest_json))
    if len(rest):
        state.setTimeoutTimestamp(max(int(day_end[~final].min()) // 1000, watermark_ms + 1))
    if out is not None:
        yield out


def depletion_input(messages: DataFrame) -> DataFrame:
    """Flattened messages with a wall-clock event time, ready for the stateful step."""
    flat = flatten_envelope(messages).select("site_id", "local_time", "id", "soil_value")
    d = event_time_columns(flat).where(F.col("event_ts").isNotNull())
    return d.withColumn("v", numeric_value("soil_value"))


def depletion_stream(messages: DataFrame, watermark: str = "1 day") -> DataFrame:
    """Per-site depletion rates of a message stream, emitted once final."""
    d = depletion_input(messages).withWatermark("event_ts", watermark)
    return d.groupBy("site_id").applyInPandasWithState(
        _advance, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def start_depletion(
    spark: SparkSession, source: str, out: str, checkpoint: str, fmt: str = "parquet",
    pattern: str | None = None, max_files: int | None = None, watermark: str = "1 day",
    trigger: dict | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Run the stream's depletion rates into a Parquet folder, checkpointed.

    ``state_partitions`` sets the number of state partitions (sites are
    spread over them) on the first run.
    """
    messages = read_message_stream(spark, source, fmt=fmt, max_files_per_trigger=max_files, file_pattern=pattern)
    rates = depletion_stream(messages, watermark)
    return start_with_state_partitions(
        spark, state_partitions, lambda: start_file_sink(rates, out, checkpoint, trigger)
    )
