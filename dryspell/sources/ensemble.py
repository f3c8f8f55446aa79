"""Ingest of decoded ensemble fields: validation, de-duplication and explode to cells.

A field is one tile of one grid for one stream, init month, member and
forecast month. Messages arrive repeated, truncated and re-sent with
corrections; the valid one per key is the latest complete message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELD_KEY = ["grid_id", "x_off", "y_off", "stream", "init_date", "member", "forecast_month"]
TILE_KEY = ["grid_id", "x_off", "y_off"]
CALENDAR_KEY = ["grid_id", "init_month"]


def messages(fields: DataFrame) -> DataFrame:
    """Each distinct message with the number of its values (``n_vals``) instead of them, and of its ``copies``.

    Everything about which message counts can be told from this narrow table.
    """
    usable = fields.where("vals is not null").dropna(subset=TILE_KEY).withColumn("n_vals", F.size("vals"))
    return usable.groupBy(*FIELD_KEY, "field_id", "received_ts", "n_vals").agg(F.count("*").alias("copies"))


def tile_lengths(messages: DataFrame) -> DataFrame:
    """Longest value array seen per tile; shorter messages of the tile are truncated.

    A grouped aggregate with map-side partial maxima, so a grid holding a large
    share of all messages still shuffles one row per tile and task.
    """
    return messages.groupBy(*TILE_KEY).agg(F.max("n_vals").alias("tile_len"))


def truncated_keys(messages: DataFrame) -> DataFrame:
    """Field keys of which no complete message arrived."""
    longest = messages.groupBy(*FIELD_KEY).agg(F.max("n_vals").alias("n_vals"))
    return longest.join(tile_lengths(messages), TILE_KEY).where("n_vals < tile_len").select(*FIELD_KEY)


def accepted_fields(fields: DataFrame, truncated: DataFrame | None = None) -> DataFrame:
    """One accepted message per field key: latest ``received_ts``, then greatest ``field_id``.

    Truncated messages never win. Exact repeats collapse because they carry the
    same ordering key. `truncated` are the keys to leave out; they are looked for
    in `fields` unless given. ``init_month`` is the calendar month of the init.
    """
    if truncated is None:
        truncated = truncated_keys(messages(fields))
    fields = fields.where("vals is not null").dropna(subset=TILE_KEY)
    # The values move once, by grid and calendar month. This exchange serves the choice of
    # messages, and downstream the per-series month windows and the statistics of a cell,
    # which compare years of one calendar month. Keys to leave out come along as rows
    # without values.
    rows = fields.withColumn("truncated", F.lit(False)).unionByName(
        truncated.withColumn("truncated", F.lit(True)), allowMissingColumns=True
    )
    rows = rows.withColumn("init_month", F.month("init_date"))
    best = rows.repartition(*CALENDAR_KEY).groupBy(*FIELD_KEY, "init_month").agg(
        F.max_by(
            F.struct("field_id", "received_ts", "width", "vals"),
            F.struct(F.size("vals"), "received_ts", "field_id"),
        ).alias("f"),
        F.bool_or("truncated").alias("truncated"),
    ).where("not truncated")
    return best.select(
        *FIELD_KEY,
        "init_month",
        F.col("f.field_id").alias("field_id"),
        F.col("f.received_ts").alias("received_ts"),
        F.col("f.width").alias("width"),
        F.col("f.vals").alias("vals"),
    )


def rejected_fields(fields: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Every raw message that is not the accepted field of its key, with the reason.

    ``truncated`` beats ``repeat`` beats ``superseded``; extra copies of one
    ``field_id`` are repeats and are counted. `known` are the fields' ``messages``,
    if there is a table of them.
    """
    found = messages(fields) if known is None else known
    copies = found.join(tile_lengths(found), TILE_KEY).withColumn("complete", F.col("n_vals") == F.col("tile_len"))
    best = (
        copies.where("complete")
        .groupBy(*FIELD_KEY)
        .agg(F.max(F.struct("received_ts", "field_id")).alias("best"))
    )
    joined = copies.join(best, FIELD_KEY, "left")
    is_best = F.coalesce(
        (F.col("best.field_id") == F.col("field_id")) & F.col("complete"), F.lit(False)
    )
    truncated = joined.where(~F.col("complete")).select(
        "field_id", F.lit("truncated").alias("reason"), F.col("copies").alias("count")
    )
    repeats = joined.where(F.col("complete") & (F.col("copies") > 1)).select(
        "field_id", F.lit("repeat").alias("reason"), (F.col("copies") - 1).alias("count")
    )
    superseded = joined.where(F.col("complete") & ~is_best).select(
        "field_id", F.lit("superseded").alias("reason"), F.lit(1).cast("bigint").alias("count")
    )
    return (
        truncated.unionByName(repeats)
        .unionByName(superseded)
        .groupBy("field_id", "reason")
        .agg(F.sum("count").cast("bigint").alias("count"))
    )


def index_ranges(domains: DataFrame, boxes: DataFrame) -> DataFrame:
    """``grid_id, x_from, x_to, y_from, y_to``: the cells whose centres a country's box may hold, and their neighbours."""
    found = domains.join(boxes, "country")
    near = {
        "x_from": F.floor((F.col("west") - F.col("lon0")) / F.col("dx")), "x_to": F.ceil((F.col("east") - F.col("lon0")) / F.col("dx")),
        "y_from": F.floor((F.col("south") - F.col("lat0")) / F.col("dy")), "y_to": F.ceil((F.col("north") - F.col("lat0")) / F.col("dy")),
    }
    return found.select("grid_id", *(value.cast("int").alias(name) for name, value in near.items()))


def crop_fields(accepted: DataFrame, ranges: DataFrame) -> DataFrame:
    """Fields without the tiles, and the rows of tiles, that lie outside their grid's range of cells.

    The values are cut as arrays, before any of them becomes a row.
    """
    first = F.greatest(F.col("y_from") - F.col("y_off"), F.lit(0))
    last = F.least(F.col("y_to") - F.col("y_off"), F.expr("(size(vals) - 1) div width").cast("int"))
    tiles = accepted.join(F.broadcast(ranges), "grid_id").withColumns({"first": first, "last": last})
    tiles = tiles.where("x_off <= x_to and x_off + width > x_from and first <= last")
    return tiles.withColumns({
        "vals": F.slice("vals", F.col("first") * F.col("width") + 1, (F.col("last") - F.col("first") + 1) * F.col("width")),
        "y_off": F.col("y_off") + F.col("first"),
    }).select(*accepted.columns)


def explode_cells(accepted: DataFrame, domains: DataFrame) -> DataFrame:
    """One row per accepted field and grid cell, with coordinates; NaN becomes NULL.

    Fields of grids without a ``domains`` row are dropped by the inner join to
    the (small, per-grid) domains table.
    """
    grids = domains.select("grid_id", "lon0", "lat0", "dx", "dy")
    cells = accepted.select(
        *[c for c in FIELD_KEY if c not in ("x_off", "y_off")],
        "x_off",
        "y_off",
        "width",
        F.posexplode("vals").alias("pos", "v"),
    )
    return (
        cells.join(grids, "grid_id", "inner")
        .select(
            "grid_id",
            "stream",
            "init_date",
            "member",
            "forecast_month",
            (F.col("forecast_month") - 1).alias("lead_time"),
            (F.col("x_off") + F.col("pos") % F.col("width")).cast("int").alias("x"),
            (F.col("y_off") + F.expr("pos div width")).cast("int").alias("y"),
            "lon0",
            "lat0",
            "dx",
            "dy",
            F.when(F.isnan("v"), F.lit(None).cast("double")).otherwise(F.col("v")).alias("tprate"),
        )
        .select(
            "grid_id",
            "stream",
            "init_date",
            "member",
            "forecast_month",
            "lead_time",
            "x",
            "y",
            (F.col("lon0") + F.col("x") * F.col("dx")).alias("lon"),
            (F.col("lat0") + F.col("y") * F.col("dy")).alias("lat"),
            "tprate",
        )
    )


def mosaic(fields: DataFrame, domains: DataFrame) -> DataFrame:
    """Assemble each field's tiles into one full-grid array, first valid value winning.

    Tiles are ordered by ``received_ts`` then ``field_id``; each grid cell takes
    the first non-NULL value, and is NULL without one. ``n_tiles`` counts the
    tiles that gave a value. The per-field group is bounded by the grid size.
    Values stay in arrays, so only the choice of messages exchanges them.
    """
    key = ["grid_id", "stream", "init_date", "member", "forecast_month"]
    tile = F.struct("received_ts", "field_id", "x_off", "y_off", "width", "vals")
    # Accepted fields are together by grid and calendar month already.
    groups = accepted_fields(fields).groupBy(*key, "init_month").agg(F.sort_array(F.collect_list(tile)).alias("tiles"))
    groups = groups.join(F.broadcast(domains.select("grid_id", "nx", "ny")), "grid_id")
    # All valid values by cell, and those of a cell by tile: the first of each cell counts.
    given = """sort_array(flatten(transform(tiles, (t, n) -> filter(
        transform(t.vals, (v, i) -> struct(
            if(t.x_off + i % t.width < nx and t.y_off + i div t.width < ny, int((t.y_off + i div t.width) * nx + t.x_off + i % t.width), null) as cell,
            n, v)),
        c -> c.cell is not null and c.v is not null and not isnan(c.v)))))"""
    first = "filter(given, (c, i) -> i = 0 or given[i - 1].cell != c.cell)"
    found = groups.withColumn("given", F.expr(given)).withColumn("found", F.expr(first))
    # Each value follows as many NULLs as there are cells without one before it.
    filled = """flatten(transform(found, (c, i) -> concat(
        array_repeat(double(NULL), c.cell - if(i = 0, -1, found[i - 1].cell) - 1), array(c.v))))"""
    rest = "array_repeat(double(NULL), nx * ny - 1 - coalesce(try_element_at(found, -1).cell, -1))"
    n_tiles = "size(array_distinct(transform(found, c -> tiles[c.n].field_id)))"
    return found.select(*key, F.expr(f"concat({filled}, {rest})").alias("vals"), F.expr(n_tiles).alias("n_tiles"))
