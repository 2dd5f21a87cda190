"""The online hybrid as a stream with keyed state: every micro-batch reads its new rows only."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import fields

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from tidemark import schema
from tidemark.functions.sizing import shock_weight
from tidemark.operators.boosting import Booster, TreeModel, load_booster, save_booster
from tidemark.operators.online import WINDOW, linear_forecasts
from tidemark.operators.served_state import RETURNS, SPANS, SeriesState
from tidemark.plans.hybrid import LINEAR_MODELS, history_rows, hybrid_training
from tidemark.plans.models import BOOSTERS, MODEL_FEATURES, fit_boosted
from tidemark.plans.strategies import preset_positions
from tidemark.session import output_dir
from tidemark.sources.tables import read_table, type_serving_columns
from tidemark.streaming.runner import job_dirs, read_batches, run_until_caught_up, table_stream, write_batch

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ARRAYS = [part.name for part in fields(SeriesState)][2:]
STATE = "last_day long, served long, " + ", ".join(f"{name} binary" for name in ARRAYS)
SERVED = "series_id long, date_id long, inputs array<double>, rolling double, shock_z double"
RESULT = "series_id long, date_id long, vol_5 double, vol_66 double, rsi double, linear_weight double, forecast double, position double"


def _packed(state: SeriesState) -> tuple:
    return state.last_day, state.served, *(np.asarray(getattr(state, name), float).tobytes() for name in ARRAYS)


def _unpacked(row: tuple) -> SeriesState:
    return SeriesState(row[0], row[1], *(np.frombuffer(bytes(part)) for part in row[2:]))


class ServedDays(StatefulProcessor):
    """Serves the rows of each series in order of arrival; days that are not later than the last one are dropped."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("series", STATE)

    def handleInitialState(self, key: tuple, initialState: pd.DataFrame, timerValues: object) -> None:
        self.state.update(tuple(initialState.iloc[0][["last_day", "served", *ARRAYS]]))

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        arrived = pd.concat(list(rows)).sort_values("arrival_id")
        state = _unpacked(self.state.get()) if self.state.exists() else SeriesState()
        model, found = LINEAR_MODELS["rolling"], []
        for row in arrived.itertuples(index=False):
            if state.last_day is None or row.date_id > state.last_day:
                inputs, forecast, shock = state.serve(row.date_id, np.asarray(row.features, float), row.last_return, row.last_rate, model)
                found.append((key[0], row.date_id, inputs, forecast, shock))
        self.state.update(_packed(state))
        yield pd.DataFrame(found, columns=["series_id", "date_id", "inputs", "rolling", "shock_z"])

    def close(self) -> None:
        pass


def initial_states(past: DataFrame) -> DataFrame:
    """The state of every series at the end of its history, from saved history rows with all model inputs."""
    seeds = linear_forecasts(past, MODEL_FEATURES, "label", {"rolling": LINEAR_MODELS["rolling"]}, only_fit=True)
    inputs = F.array(*(F.col(name).cast("double") for name in MODEL_FEATURES)).alias("inputs")
    averages = F.array(*(F.col(f"ema_{span}") for span in SPANS)).alias("averages")
    rows = past.select("series_id", "date_id", inputs, averages, schema.RETURN, schema.RATE).join(seeds, "series_id")

    def last(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date_id")
        end = series.iloc[-1]
        state = SeriesState(
            int(end["date_id"]), 0, np.stack(series["inputs"].iloc[-WINDOW:]).ravel(),
            series[schema.RETURN].to_numpy()[-RETURNS:], series[schema.RATE].to_numpy()[-RETURNS:],
            end["averages"] if len(series) > 1 else np.empty(0), np.array(dict(end["seed"])["rolling"]),
        )
        return pd.DataFrame([(end["series_id"], *_packed(state))], columns=["series_id", "last_day", "served", *ARRAYS])

    return rows.groupBy("series_id").applyInPandas(last, f"series_id long, {STATE}")


def _prepared(spark: SparkSession, base_dir: str, folder: str, booster: Booster) -> tuple[DataFrame, TreeModel]:
    """Starting states and trees, made from the history on the first run and loaded on later ones."""
    try:
        return spark.read.parquet(f"{folder}/states"), load_booster(spark, f"{folder}/trees")
    except AnalysisException:
        past = history_rows(spark, base_dir).checkpoint()
        initial_states(past).write.mode("overwrite").parquet(f"{folder}/states")
        save_booster(spark, fit_boosted(hybrid_training(past), booster), f"{folder}/trees")
        return spark.read.parquet(f"{folder}/states"), load_booster(spark, f"{folder}/trees")


def stream_hybrid_positions(spark: SparkSession, base_dir: str, feed_dir: str, booster: Booster = BOOSTERS["hybrid"],
                            max_files: int | None = None) -> DataFrame:
    """Positions of the final hybrid for all served rows that have arrived in ``feed_dir``.

    A run takes in the files that are new since the last one and stops. What a
    series needs of its past is keyed state, which starts from the history in
    ``base_dir``; rows that arrive after a later day of their series are dropped.
    """
    checkpoint, out = job_dirs(spark, "stream_hybrid_positions", feed_dir)
    states, trees = _prepared(spark, base_dir, out, booster)
    feed = type_serving_columns(table_stream(spark, feed_dir, "serving_feed", max_files).where("series_id is not null and date_id is not null"))
    raw = [*schema.D_COLUMNS, *schema.FEATURE_COLUMNS]
    rows = feed.select(
        "series_id", "date_id", "arrival_id",
        F.array(*(F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in raw)).alias("features"),
        F.col("lagged_forward_returns").alias("last_return"), F.col("lagged_risk_free_rate").alias("last_rate"),
    )

    def size(batch: DataFrame, number: int) -> None:
        named = {name: F.col("inputs")[place] for place, name in enumerate(MODEL_FEATURES)}
        state = batch.withColumns({**named, "w_shock": shock_weight(F.nanvl("shock_z", F.lit(None)))})
        sized = preset_positions(state, trees, "final", keep=("vol_5", "vol_66", "rsi"))
        columns = [name.split()[0] for name in RESULT.split(", ")]
        write_batch(sized.withColumnRenamed("w_linear", "linear_weight").select(columns), f"{out}/rows", number)

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        served = rows.groupBy("series_id").transformWithStateInPandas(
            ServedDays(), SERVED, "Append", "None", initialState=states.groupBy("series_id"))
        run_until_caught_up(served.writeStream.foreachBatch(size), checkpoint)
    finally:
        spark.conf.set(STATE_STORE, before)
    return read_batches(spark, f"{out}/rows", StructType.fromDDL(RESULT)).drop("batch_id")


def replay_served_feed(spark: SparkSession, base_dir: str, files: int = 3, booster: Booster = BOOSTERS["hybrid"]) -> DataFrame:
    """Serve the whole feed as it arrived: in several files, with a stop and a restart after each.

    The result is that of the batch strategy over the history and the rows that
    came in order, however the feed is cut.
    """
    feed = read_table(spark, base_dir, "serving_feed")
    first, last = feed.agg(F.min("arrival_id"), F.max("arrival_id")).first()
    folder = f"{output_dir(spark, 'replay_served_feed', base_dir)}/{uuid.uuid4().hex}"
    if first is None:
        return spark.createDataFrame([], RESULT)
    part = F.floor((F.col("arrival_id") - first) * files / (last - first + 1))
    for number in range(files):
        feed.where(part == number).write.mode("append").parquet(f"{folder}/serving_feed.parquet")
        found = stream_hybrid_positions(spark, base_dir, folder, booster)
    return found
