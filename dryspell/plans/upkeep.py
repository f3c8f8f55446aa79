"""Tables kept month by month: a changed field rebuilds its own months only.

A table has a log of what was built: country, month, a mark of the fields that went
into it, and the build that holds its rows. Builds are only ever added. A month is
read from the build whose mark is that of the present fields. So a late field leaves
all other months as they are, a build that was stopped is never seen, and jobs that
run at the same time don't disturb each other.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dryspell.sources import sinks

if TYPE_CHECKING:
    from dryspell.plans.context import Forecasts

MONTH = ["country", "init_date"]
LOG = "country string, init_date date, mark long, build string"


def maintained(job: Forecasts, folder: str, build: Callable[[Forecasts], DataFrame]) -> DataFrame:
    """The table in `folder`, after building the months that it lacks for the present fields."""
    spark, log = job.spark, f"{folder}/log"

    def built() -> DataFrame:
        found = spark.read.schema(LOG).parquet(log) if sinks.exists(spark, log) else spark.createDataFrame([], LOG)
        return job.marks.join(found, [*MONTH, "mark"], "left")

    # A row per country and month.
    months = built().groupBy(*MONTH, "mark").agg(F.min("build").alias("build")).collect()
    missing = [tuple(month[:3]) for month in months if month.build is None]
    if missing or not sinks.exists(spark, log):
        # The tables of a whole job serve other queries as well, so a first build makes those.
        source = job if len(missing) == len(months) else job.some_months([month[:2] for month in missing])
        number = f"b-{uuid.uuid4().hex}"
        scope = spark.createDataFrame(missing, "country string, init_date date, mark long")
        # A folder per month serves all countries: their number must not multiply the files. A row
        # without values marks each month of a country, so that also an empty build can be read.
        rows = build(source).unionByName(scope.select(*MONTH), allowMissingColumns=True)
        sinks.write_partitions(rows, f"{folder}/rows/build={number}", ["init_date"])
        scope.withColumn("build", F.lit(number)).write.mode("append").parquet(log)
    chosen = built().groupBy(*MONTH).agg(F.min("build").alias("build"))
    rows = sinks.read_partitions(spark, f"{folder}/rows", [*MONTH, "build"])
    # Files of other builds are not opened.
    return rows.join(F.broadcast(chosen), [*MONTH, "build"], "left_semi").drop("build")
