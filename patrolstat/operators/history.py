"""What came before: earlier incidents nearby, earlier versions of an incident, earlier published figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAY = 86_400_000_000
VERSIONED = ("primary_type", "iucr", "location_description", "arrest", "domestic")


def wall_micros(ts: str) -> Column:
    """Microseconds since 1970 of a timestamp without zone, whatever the session's zone."""
    return F.expr(f"unix_date(to_date({ts})) * {_DAY}L + hour({ts}) * 3600000000L + minute({ts}) * 60000000L"
                  f" + cast(extract(second from {ts}) * 1000000 as bigint)")


def prior_activity(incidents: DataFrame) -> DataFrame:
    """Activity strictly before each incident with a time: others of its beat in 7 and 30 days, days since the last
    of its type on its block.

    No window holds more than 60 days of a beat or 30 of a block, so a busy beat is spread over many tasks: time is cut
    into months of 30 days, an incident is looked at in its own and the next one, and only the last moment of each
    month is carried further. Counts are NULL without a beat; the days are NULL without block, type or predecessor.
    """
    span = 30 * _DAY
    rows = incidents.where("ts is not null").select("id", "ts", "beat", "block", "primary_type", wall_micros("ts").alias("t")) \
        .withColumn("part", F.floor(F.col("t") / span))

    near = Window.partitionBy("beat", "at").orderBy("t")
    recent = rows.where("beat is not null").select("id", "beat", "t", "part", F.explode(F.array("part", F.col("part") + 1)).alias("at")) \
        .select("id", "part", "at", *(F.count("*").over(near.rangeBetween(-days * _DAY, -1)).alias(f"beat_{days}d") for days in (7, 30))) \
        .where("part = at").drop("part", "at")

    place = ["block", "primary_type"]
    known = rows.dropna(subset=place)
    inside = F.max("t").over(Window.partitionBy(*place, "part").orderBy("t").rangeBetween(Window.unboundedPreceding, -1))
    carried = known.groupBy(*place, "part").agg(F.max("t").alias("last")) \
        .withColumn("before", F.lag("last").over(Window.partitionBy(*place).orderBy("part"))).drop("last")
    repeats = known.withColumn("inside", inside).join(carried, [*place, "part"]) \
        .select("id", ((F.col("t") - F.coalesce("inside", "before")) / _DAY).alias("days_since_repeat"))
    return rows.select("id", "ts").join(recent, "id", "left").join(repeats, "id", "left")


def versions(rows: DataFrame) -> DataFrame:
    """The successive states of every incident, from typed `rows` with a `precedence` that orders deliveries.

    Of rows with one id and one `updated_on`, the one with the smallest precedence counts. Successive rows that agree
    in all of `VERSIONED` are one version, valid until the next one begins.
    """
    single = rows.groupBy("id", "updated_on").agg(F.min_by(F.struct(*VERSIONED), "precedence").alias("state"))
    in_time = Window.partitionBy("id").orderBy(F.col("updated_on").asc_nulls_first())
    new = F.row_number().over(in_time).eqNullSafe(1) | ~F.col("state").eqNullSafe(F.lag("state").over(in_time))
    numbered = single.withColumn("new", new.cast("int")).withColumn("version", F.sum("new").over(in_time).cast("int"))
    found = numbered.groupBy("id", "version").agg(F.min("updated_on").alias("valid_from"), F.first("state").alias("state"))
    order = Window.partitionBy("id").orderBy("version")
    return found.select("id", "version", "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
                        F.lead("version").over(order).isNull().alias("is_current"), "state.*")


def monthly_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Incidents and arrests per month in two states of the analysis table, and how many came, went or changed arrest."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("id", F.struct(F.trunc(F.to_date("ts"), "month").alias("month"), "arrest").alias(name))

    both = side(before, "b").join(side(after, "a"), "id", "full")
    old, new = F.col("b").isNotNull(), F.col("a").isNotNull()
    flags = {"n_before": (old, False), "n_after": (False, new), "arrests_before": (F.col("b.arrest"), False), "arrests_after": (False, F.col("a.arrest")),
             "n_late": (False, new & ~old), "n_withdrawn": (old & ~new, False),
             "n_arrest_changed": (False, old & new & ~F.col("a.arrest").eqNullSafe(F.col("b.arrest")))}

    def entry(month: str, at: int) -> Column:
        return F.struct(F.col(month).alias("month"), *((F.lit(pair[at]) if pair[at] is False else pair[at]).alias(c) for c, pair in flags.items()))

    months = both.select(F.inline(F.array(entry("b.month", 0), entry("a.month", 1)))).where("month is not null")
    return months.groupBy("month").agg(*(F.count_if(c).alias(c) for c in flags)) \
        .withColumn("completeness", F.expr("try_divide(n_before, n_after)"))
