"""Streaming jobs equal their batch counterparts and survive restarts."""

import os
import uuid

import pytest
from terroir.operators.metrics import build_sensor_data, with_depletion_rate
from terroir.operators.envelope import flatten_envelope
from terroir.operators.windows import tumbling_windows
from terroir.plans import insights, streams
from terroir.session import shared_dir
from tests.messages import envelope, golden_messages, messages_frame

FAR_FUTURE = "2100-01-01T00:00:00"


def _fresh(spark):
    return f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}"


def land(frame, folder, name, mtime):
    """Write one landing file and give it a modification time."""
    tmp = f"{folder}-tmp-{name}"
    frame.coalesce(1).write.parquet(tmp)
    part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))
    os.utime(os.path.join(folder, f"{name}.parquet"), (mtime, mtime))


def made_up_messages(spark, start_day, n_days, sites=("A", "B"), probes=3):
    """Made-up hourly readings for a few sites, with a copy and a bad value."""
    values = []
    for d in range(n_days):
        date = f"2024-01-{start_day + d:02d}"
        for h in range(0, 24, 6):
            for s in sites:
                for p in range(probes):
                    lt = f"{date}T{h:02d}:00:00+11:00"
                    values.append(envelope(f"{s}{p}-{date}-{h}", s, f"{s}{p}", date, "%VWC",
                                           str(10 + (d * 7 + h + p) % 30), local_time=lt))
    values.append(values[-1])
    values.append(envelope("bad", "A", "A0", f"2024-01-{start_day:02d}", "%VWC", "n/a",
                           local_time=f"2024-01-{start_day:02d}T03:00:00"))
    values.append("{oops")
    return messages_frame(spark, values)


def test_streams_read_a_table_of_several_files(spark):
    folder = _fresh(spark)
    golden_messages(spark).repartition(3).write.parquet(f"{folder}/sensor_messages.parquet")
    assert streams.read_message_stream(spark, folder).count() == 9
    found = streams.stream_alerts(spark, folder).select("id", "rule").collect()
    assert found
    assert sorted(found) == sorted(insights.alerts(spark, folder).select("id", "rule").collect())
