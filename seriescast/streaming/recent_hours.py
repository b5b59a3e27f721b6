"""The hours of a series that a correction can still reach, held in Spark's state store.

State is one row per transformer: the readings that could still be tied with or beaten by a later one.  Hours
that are past the lateness limit leave it, with the next reading of their transformer or, if none comes, when
the stream's event time has passed them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from seriescast.functions.timecols import epoch_seconds
from seriescast.plans.ingest import _feed_rank
from seriescast.schema import CHANNELS, FEED_PREFERENCE

KEY = "transformer_id"
RANKS = len(FEED_PREFERENCE) + 1
VALUES = ", ".join(f"{c} double" for c in CHANNELS)
UPDATES = f"{KEY} long, seconds long, substation_id string, {VALUES}, kept boolean"


def best_readings(rows: pd.DataFrame) -> pd.DataFrame:
    """Per hour the readings of highest priority, one for each distinct set of values; a clean hour has one."""
    top = rows[rows["priority"] == rows.groupby("seconds")["priority"].transform("max")]
    return top.sort_values("substation_id", na_position="last").drop_duplicates(["seconds", *CHANNELS])


def resolver(lateness: float, disorder: float) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """The update of one transformer's state by new readings; limits are in hours."""

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        new = pd.concat(list(batches), ignore_index=True)
        known = [pa.ipc.open_stream(state.get[0]).read_pandas()] if state.exists else []
        best = best_readings(pd.concat([*known, new], ignore_index=True))
        changed = best[best["seconds"].isin(new["seconds"])]
        alone = ~changed["seconds"].duplicated(keep=False)
        out = changed.assign(kept=alone, **{KEY: key[0]}).drop_duplicates("seconds")
        yield out[[KEY, "seconds", "substation_id", *CHANNELS, "kept"]]

        # Readings come in order of arrival but for ``disorder``, so no later one can reach further back than this.
        now = max(state.getCurrentWatermarkMs() / 1000, new["priority"].max() / 1e6 / RANKS - 3600 * disorder)
        open_ = best[best["seconds"] + 3600 * lateness >= now]
        if open_.empty:
            if state.exists:
                state.remove()
            return
        table = pa.Table.from_pandas(open_, preserve_index=False)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        state.update((sink.getvalue().to_pybytes(),))
        last = int(1000 * (open_["seconds"].max() + 3600 * lateness))
        state.setTimeoutTimestamp(max(last, state.getCurrentWatermarkMs()) + 1)

    return update


def resolved_hours(accepted: DataFrame, lateness: float = 48.0, disorder: float = 1.0) -> DataFrame:
    """A stream of accepted readings resolved to hours, by the rules of batch ingest.

    ``accepted`` has the columns of the clean series, and only readings received at most ``lateness`` hours after
    their hour.  Readings arrive in order of ``received_at``, but for ``disorder`` hours.  Every batch gives a row
    for each hour that it has readings of: the hour's clean row as it stands now, or ``kept = false`` if its best
    readings disagree.  Later rows replace earlier ones.
    """
    arrival = epoch_seconds(F.col("received_at"))
    # One number orders readings: microseconds of arrival, then the feed's place in the order of preference.
    priority = F.round(arrival * 1_000_000).cast("long") * RANKS + (len(FEED_PREFERENCE) - _feed_rank(F.col("feed")))
    rows = accepted.select(
        # Spark needs an instant as event time; wall-clock times count as UTC here and in the hours' expiry.
        KEY, F.timestamp_seconds(arrival).alias("arrived"), epoch_seconds(F.col("ds")).cast("long").alias("seconds"),
        F.col("substation_id").cast("string"), *CHANNELS, priority.alias("priority"),
    ).withWatermark("arrived", f"{int(disorder * 3600)} seconds")
    hours = rows.groupBy(KEY).applyInPandasWithState(
        resolver(lateness, disorder), UPDATES, "readings binary", "update", GroupStateTimeout.EventTimeTimeout
    )
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return hours.select(
        KEY, F.col("substation_id").cast("long"), (start + F.make_dt_interval(secs=F.col("seconds"))).alias("ds"), *CHANNELS, "kept"
    )
