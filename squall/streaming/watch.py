"""Watch departures live: each airport's running delay, and an alarm when an airport falls silent."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from squall.functions.utc import utc_month
from squall.operators.flights import minutes_late
from squall.sources import keyed

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # the processor runs in Python processes of its own

STATE = "last_ms bigint, departures bigint, running_delay bigint, alarmed boolean"
COLUMNS = ["silent_since", "departures", "running_delay"]
OUTPUT = "airport_code string, last_departure timestamp, departures bigint, running_delay bigint, alarm boolean"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class DepartureWatch(StatefulProcessor):
    """Keeps an airport's last departure and totals, and a timer for when its silence becomes an alarm.

    An alarm comes from the timer, once departures elsewhere show that the time has passed, or from the airport's
    own next departure if that comes first.  A repeated record of the last moment's flights is recognised by its id.
    """

    def __init__(self, silence_ms: int):
        self.silence_ms = silence_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("state", STATE)
        self.latest = handle.getListState("latest", "flight_id bigint")

    def close(self) -> None:
        pass

    def _told(self, key: tuple, last: int, departures: int, delay: int, alarm: bool) -> tuple:
        return key[0], pd.Timestamp(last, unit="ms"), departures, delay, alarm

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = self.state.get() if self.state.exists() else None
        last, departures, delay, alarmed = known or (None, 0, 0, False)
        ids = {row[0] for row in self.latest.get()} if known else set()
        if known and not alarmed:
            self.handle.deleteTimer(last + self.silence_ms)
        found = []
        for at, flight, late in sorted({(int(r.departed_ms), int(r.flight_id), int(r.delay)) for part in rows for r in part.itertuples()}):
            if flight in ids and at == last:
                continue
            if last is not None and at > last:
                if at > last + self.silence_ms and not alarmed:
                    found.append(self._told(key, last, departures, delay, True))
                alarmed, ids = False, set()
            last = at if last is None else max(at, last)
            departures, delay = departures + 1, delay + late
            ids.add(flight)
        self.state.update((last, departures, delay, alarmed))
        self.latest.put([(flight,) for flight in sorted(ids)])
        if not alarmed:
            self.handle.registerTimer(last + self.silence_ms)
        found.append(self._told(key, last, departures, delay, False))
        yield pd.DataFrame(found, columns=self.columns)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, departures, delay, _ = self.state.get()
        self.state.update((last, departures, delay, True))
        yield pd.DataFrame([self._told(key, last, departures, delay, True)], columns=self.columns)

    columns = [field.split()[0] for field in OUTPUT.split(", ")]


def watch_departures(flights: DataFrame, silence: str = "24 hours") -> DataFrame:
    """Updates of each airport's running delay, and alarms, from flights that arrive in order of departure.

    Flights that have not left do not count, and early ones add no delay.  ``departures`` and ``running_delay`` count
    up to ``last_departure``; with ``alarm``, that is the last one before a silence.
    """
    departed = flights.where(F.col("actual_departure").isNotNull()).select(
        F.col("origin").alias("airport_code"), "flight_id", "actual_departure", F.unix_millis("actual_departure").alias("departed_ms"),
        F.greatest(minutes_late("actual_departure", "scheduled_departure"), F.lit(0)).alias("delay"))
    # The watermark stays just behind the last departure, so that others of the same moment still count.
    return (departed.withWatermark("actual_departure", "1 millisecond").groupBy("airport_code")
            .transformWithStateInPandas(DepartureWatch(int(pd.Timedelta(silence).total_seconds() * 1000)), OUTPUT, "Append", "EventTime"))


def _store(batch: DataFrame, batch_id: int, root: str) -> None:
    """Put a batch's alarms and totals into their tables; a replayed batch changes nothing."""
    batch = batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).persist()
    alarms = batch.where("alarm").withColumnRenamed("last_departure", "silent_since").drop("alarm")
    keyed.merge_keyed(alarms, f"{root}/alarms", ["airport_code", "silent_since"], F.col("batch_id"), "month", utc_month("silent_since"))
    totals = batch.where("not alarm").drop("alarm")
    keyed.merge_keyed(totals, f"{root}/totals", ["airport_code"], F.col("batch_id"), "part", F.lit("all"))
    batch.unpersist()


def start_departure_watch(flights: DataFrame, root: str, checkpoint_path: str, silence: str = "24 hours",
                          processing_time: str | None = None) -> StreamingQuery:
    """Keep the tables of alarms and of running delays under ``root`` current; a restart resumes from the checkpoint."""
    spark = flights.sparkSession
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # the store that timers need; a query keeps the one it has started with
    try:
        writer = (watch_departures(flights, silence).writeStream.option("checkpointLocation", checkpoint_path)
                  .foreachBatch(lambda batch, number: _store(batch, number, root)))
        return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()
    finally:
        spark.conf.set(PROVIDER, before)


def read_alarms(spark: SparkSession, root: str) -> DataFrame:
    """One row per airport and silence, with its totals up to then."""
    stored = keyed.read_keyed(spark, f"{root}/alarms")
    if stored is None:
        return spark.createDataFrame([], "airport_code string, silent_since timestamp, departures bigint, running_delay bigint")
    return stored.select("airport_code", *COLUMNS)


def read_running_delays(spark: SparkSession, root: str) -> DataFrame:
    """Each airport's departures and delay so far."""
    stored = keyed.read_keyed(spark, f"{root}/totals")
    if stored is None:
        return spark.createDataFrame([], "airport_code string, last_departure timestamp, departures bigint, running_delay bigint")
    return stored.select("airport_code", "last_departure", "departures", "running_delay")
