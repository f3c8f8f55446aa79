"""Alert classes from a likelihood or a trigger, over configured levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_ALERT = "no"


def by_probability(likelihood: Column, levels: Column) -> Column:
    """Class of the largest threshold <= likelihood; later entries win ties; else 'no'."""
    ranked = F.transform(
        levels, lambda l, i: F.struct(l["threshold"].alias("t"), i.alias("i"), l["alert_class"].alias("c"))
    )
    hit = F.array_max(F.filter(ranked, lambda s: s["t"] <= likelihood))
    return F.when(likelihood.isNull(), F.lit(NO_ALERT)).otherwise(F.coalesce(hit["c"], F.lit(NO_ALERT)))


def by_trigger(triggered: Column, levels: Column) -> Column:
    """Top class (earlier entry on a tie) when triggered, else 'no'."""
    ranked = F.transform(
        levels, lambda l, i: F.struct(l["threshold"].alias("t"), (-i).alias("i"), l["alert_class"].alias("c"))
    )
    top = F.array_max(ranked)["c"]
    return F.when(triggered == 1, F.coalesce(top, F.lit(NO_ALERT))).otherwise(F.lit(NO_ALERT))


def classify(alert_by: Column, triggered: Column, likelihood: Column, levels: Column) -> Column:
    return (
        F.when(alert_by == "trigger", by_trigger(triggered, levels))
        .when(alert_by == "probability", by_probability(likelihood, levels))
        .otherwise(F.lit(None).cast("string"))
    )
