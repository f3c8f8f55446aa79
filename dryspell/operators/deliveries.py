"""What deliveries of field messages change: accepted fields over time, and the forecasts they touch.

Everything here works on messages without their values (``sources.ensemble.messages``).
A delivery is what arrived in one calendar month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dryspell.sources.ensemble import FIELD_KEY, TILE_KEY, tile_lengths

MONTH = ["grid_id", "stream", "init_date"]


def accepted_ids(messages: DataFrame) -> DataFrame:
    """The accepted message per field key, by its ``field_id``."""
    complete = messages.join(tile_lengths(messages), TILE_KEY).where("n_vals = tile_len")
    return complete.groupBy(*FIELD_KEY).agg(F.max_by("field_id", F.struct("received_ts", "field_id")).alias("field_id"))


def _in_calendar_month(table: DataFrame, *columns: str | Column) -> DataFrame:
    return table.select("grid_id", F.month("init_date").alias("init_month"), *columns)


def forecast_marks(messages: DataFrame, grids: DataFrame) -> DataFrame:
    """``country, init_date, mark`` per forecast; the mark changes with any field that the forecast is made from."""
    mark = F.expr("bit_xor(xxhash64(grid_id, x_off, y_off, stream, init_date, member, forecast_month, field_id))")
    months = accepted_ids(messages).groupBy(*MONTH).agg(mark.alias("mark"))
    hindcast = _in_calendar_month(months.where("stream = 'hindcast'"), "mark").groupBy("grid_id", "init_month").agg(F.bit_xor("mark").alias("hindcast"))
    forecast = months.where("stream = 'forecast'").withColumn("init_month", F.month("init_date"))
    both = forecast.join(hindcast, ["grid_id", "init_month"], "left").join(grids.select("grid_id", "country"), "grid_id")
    return both.groupBy("country", "init_date").agg(F.bit_xor(F.xxhash64("grid_id", "mark", "hindcast")).alias("mark"))


def acceptance_history(messages: DataFrame) -> DataFrame:
    """When the accepted message of a key changed: ``delivery``, the new ``field_id`` (null: none any more) and ``until``, the delivery of the next change.

    A delivery can change a key by a message of its own, or by showing that the
    tile's messages so far were truncated.
    """
    dated = messages.withColumn("delivery", F.trunc("received_ts", "month"))
    so_far = Window.partitionBy(*TILE_KEY).orderBy("delivery")
    lengths = dated.groupBy(*TILE_KEY, "delivery").agg(F.max("n_vals").alias("longest")).withColumn("tile_len", F.max("longest").over(so_far))
    grown = lengths.withColumn("before", F.lag("tile_len").over(so_far)).where("before < tile_len").select(*TILE_KEY, "delivery")
    # A tile has few lengths over time, and a key few messages.
    touched = dated.select(*FIELD_KEY, "delivery").unionByName(dated.select(*FIELD_KEY).distinct().join(grown, TILE_KEY).select(*FIELD_KEY, "delivery")).distinct()
    known = touched.join(lengths.select(*TILE_KEY, "delivery", "tile_len"), [*TILE_KEY, "delivery"]).join(
        dated.withColumnRenamed("delivery", "arrived"), FIELD_KEY
    ).where("arrived <= delivery")
    complete = F.when(F.col("n_vals") == F.col("tile_len"), F.struct("received_ts", "field_id"))
    best = known.groupBy(*FIELD_KEY, "delivery").agg(F.max(complete)["field_id"].alias("field_id"))
    in_order = Window.partitionBy(*FIELD_KEY).orderBy("delivery")
    changed = best.withColumn("before", F.lag("field_id").over(in_order)).where(~F.col("field_id").eqNullSafe(F.col("before"))).drop("before")
    return changed.withColumn("until", F.lead("delivery").over(in_order))


def as_of(history: DataFrame, delivery: Column) -> Column:
    """Whether a row of the history holds after `delivery`."""
    return F.col("field_id").isNotNull() & (history["delivery"] <= delivery) & (history["until"].isNull() | (history["until"] > delivery))


def rebuilt_forecasts(history: DataFrame) -> DataFrame:
    """``delivery, grid_id, init_date, n_fields``: the forecasts that a delivery touches, and by how many fields.

    A forecast is touched by its own fields and by the hindcasts of its calendar
    month, once it has accepted fields.
    """
    changes = history.groupBy("delivery", *MONTH).agg(F.count("*").alias("n"))
    own = changes.where("stream = 'forecast'").select("delivery", "grid_id", "init_date", "n")
    past = _in_calendar_month(changes.where("stream = 'hindcast'"), "delivery", "n").groupBy("delivery", "grid_id", "init_month").agg(F.sum("n").alias("n"))
    months = history.where("stream = 'forecast'").select("grid_id", "init_date", F.month("init_date").alias("init_month")).distinct()
    by_hindcast = past.join(months, ["grid_id", "init_month"]).select("delivery", "grid_id", "init_date", "n")
    touched = own.unionByName(by_hindcast).groupBy("delivery", "grid_id", "init_date").agg(F.sum("n").alias("n_fields"))
    held = history.where("stream = 'forecast' and field_id is not null").select("grid_id", "init_date", F.col("delivery").alias("since"), F.col("until").alias("to")).distinct()
    has_fields = touched.join(held, ["grid_id", "init_date"]).where("since <= delivery and (to is null or to > delivery)")
    return has_fields.groupBy("delivery", "grid_id", "init_date").agg(F.first("n_fields").alias("n_fields"))
