"""Event deduplication with state that expires.

A copy is dropped when its event was delivered within the horizon before it, so the
time of an event's last delivery is all the state there is.  It is dropped
once the horizon has passed without another delivery.  This goes by the clock and
not by a watermark, because a watermark would drop new events that arrive late.

Events share state by a hash of their id, so Spark calls the state function once for
many events and not for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerline.operators import events as EV
from ledgerline.session import run_dir, session_setting
from ledgerline.sources.events import SETTLEMENT_TOPICS, read_events
from ledgerline.streaming import run_until_drained

DELIVERY = "event_id string, topic string, kafka_partition int, kafka_offset long, event_type string, received_at timestamp"
DELIVERED = ["event_id", *EV.POSITION, "event_type", "received_at"]
#: Groups of events that share state.
GROUPS = 1 << 13
#: Per event of a group: time of its last delivery (microseconds), and when it is forgotten (milliseconds by the clock).
RECENT = "event_ids array<string>, last_at array<long>, until array<long>"
#: Rows of a group that are put in order together.
SORTED_ROWS = 1_000_000
NEVER = np.iinfo(np.int64).min


def recent_filter(horizon_seconds: int):
    """The state function of a group of events.  It needs nothing of this package on the executors."""

    def joined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Consecutive ``frames`` put together until they hold enough rows."""
        held = []
        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) >= SORTED_ROWS:
                yield pd.concat(held)
                held = []
        if held:
            yield pd.concat(held)

    def first_deliveries(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        ids, last_at, until = state.get if state.exists else ([], [], [])
        known = pd.DataFrame({"last": np.array(last_at, np.int64), "until": np.array(until, np.int64)},
                             index=pd.Index(ids, dtype=object))
        known = known[known["until"] > now]
        for rows in () if state.hasTimedOut else joined(batches):
            rows = rows.sort_values(["event_id", "received_at", "kafka_offset"])
            event, at = rows["event_id"].to_numpy(), rows["received_at"].to_numpy("datetime64[us]").astype(np.int64)
            first = np.concatenate([[True], event[1:] != event[:-1]])
            last = known["last"].reindex(event, fill_value=NEVER).to_numpy()
            previous = np.maximum(last, np.where(first, NEVER, np.roll(at, 1)))
            fresh = first & (last == NEVER) | (at != NEVER) & (np.abs(at - previous) > horizon_seconds * 1_000_000)
            yield rows.loc[fresh, DELIVERED]
            newest = pd.Series(np.maximum(at, last), index=event).groupby(level=0).max()
            known = pd.concat([known[~known.index.isin(newest.index)],
                               pd.DataFrame({"last": newest, "until": now + horizon_seconds * 1000})])
        if len(known):
            state.update((known.index.tolist(), known["last"].tolist(), known["until"].tolist()))
            state.setTimeoutDuration(int(known["until"].max()) - now)
        elif state.exists:
            state.remove()

    return first_deliveries


def start_recent_events(spark: SparkSession, location: str, out: str, checkpoint: str, horizon: str = "1 day",
                        available_now: bool = True, max_files_per_trigger=None, kafka_options: dict | None = None):
    """Start the deduplication over the bus feed; returns the query.  New events always
    pass, however late; so does a copy after a pause longer than ``horizon``."""
    events = EV.decode_events(read_events(spark, location, SETTLEMENT_TOPICS, kafka_options, max_files_per_trigger))
    fresh = (events.filter(~F.col("malformed")).select(*DELIVERED)
             .withColumn("event_group", F.pmod(F.xxhash64("event_id"), F.lit(GROUPS)))
             .groupBy("event_group").applyInPandasWithState(
                 recent_filter(int(pd.Timedelta(horizon).total_seconds())), DELIVERY, RECENT, "append",
                 GroupStateTimeout.ProcessingTimeTimeout))
    writer = fresh.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    if not available_now:
        return writer.trigger(processingTime="1 second").start()
    # A clock timer always asks for one more micro-batch, so a drain would never end.
    with session_setting(spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"):
        return writer.trigger(availableNow=True).start()


def dedup_events_within_horizon(spark: SparkSession, location: str, horizon: str = "1 day") -> DataFrame:
    """Drain the bus feed once: deliveries without those that repeat an event within
    ``horizon`` of its previous delivery (by ``received_at``)."""
    work = run_dir(spark, "recent-events")
    run_until_drained(start_recent_events(spark, location, f"{work}/out", f"{work}/checkpoint", horizon))
    return spark.read.schema(DELIVERY).parquet(f"{work}/out")
