"""Jobs about the past of incidents and of the published table, as `(spark, tables_dir)` functions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstat.operators import clusters, history
from patrolstat.plans.refresh import refresh_upsert
from patrolstat.plans.tables import _over_clean as _clean_sql
from patrolstat.plans.tables import clean, raw
from patrolstat.session import stored
from patrolstat.sources.incidents import typed_incidents

log = logging.getLogger(__name__)


def soft_duplicates(spark, tables_dir):
    """Likely double reports: one type, block and day under several case numbers. Logs how many there are."""
    groups = stored(clusters.soft_duplicates(clean(spark, tables_dir)))
    found = groups.agg(F.count("*").alias("groups"), F.coalesce(F.sum("n"), F.lit(0)).alias("incidents")).first()
    log.info("%d groups of likely double reports with %d incidents", found["groups"], found["incidents"])
    return groups


def space_time_hotspots(spark, tables_dir):
    """Where and when incidents cluster beyond chance."""
    return clusters.space_time_hotspots(clean(spark, tables_dir))


def prior_activity(spark, tables_dir):
    """Recent activity before each incident, as features that never look ahead."""
    return history.prior_activity(stored(clean(spark, tables_dir).select("id", "ts", "beat", "block", "primary_type")))


def incident_versions(spark, tables_dir):
    """Every state an incident had in the main export and the re-exports.

    Of rows exported at the same time, re-exports come before the main export, later ones first, then the order within
    the table.
    """
    def delivered(name: str, *first) -> DataFrame:
        place = F.struct(*first, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
        table = raw(spark, tables_dir, name)
        return typed_incidents(table.select("*", place.alias("precedence")), keep=("precedence",)) \
            .select("id", "updated_on", "precedence", *history.VERSIONED)

    main = delivered("incident_raw", F.lit(1).alias("source"), F.lit(0).alias("age"))
    again = delivered("incident_refresh", F.lit(0).alias("source"), (-F.unix_date("export_date")).alias("age"))
    return history.versions(main.union(again))


def refresh_impact(spark, tables_dir):
    """How re-exports changed the monthly figures, and so how complete recent months were when first published."""
    return history.monthly_changes(clean(spark, tables_dir), refresh_upsert(spark, tables_dir))


SOFT_DUPLICATES_SQL = _clean_sql("""
SELECT ts::DATE AS date, block, primary_type, count(*) AS n, list_sort(list(id)) AS ids,
  (epoch_us(max(ts)) - epoch_us(min(ts))) / 60000000 AS minutes_apart
FROM clean WHERE ts IS NOT NULL AND block IS NOT NULL AND primary_type IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1""")

PRIOR_ACTIVITY_SQL = _clean_sql("""
SELECT id, ts,
  CASE WHEN beat IS NOT NULL THEN count(*) OVER (PARTITION BY beat ORDER BY ts
    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) END AS beat_7d,
  CASE WHEN beat IS NOT NULL THEN count(*) OVER (PARTITION BY beat ORDER BY ts
    RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) END AS beat_30d,
  CASE WHEN block IS NOT NULL AND primary_type IS NOT NULL THEN (epoch_us(ts) - epoch_us(max(ts) OVER (PARTITION BY block, primary_type
    ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))) / 86400000000 END AS days_since_repeat
FROM clean WHERE ts IS NOT NULL""")

SPACE_TIME_HOTSPOTS_SQL = _clean_sql("""
, seen AS (SELECT floor(100 * longitude)::INTEGER AS cell_x, floor(100 * latitude)::INTEGER AS cell_y, date_trunc('month', ts)::DATE AS month
  FROM clean WHERE ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
counts AS (SELECT cell_x, cell_y, month, count(*) AS n FROM seen GROUP BY ALL),
cube AS (SELECT x.x::INTEGER AS cell_x, y.y::INTEGER AS cell_y, m.m::DATE AS month FROM range(-8795, -8749) x(x), range(4160, 4206) y(y),
  (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS m FROM counts) m),
filled AS (SELECT cell_x, cell_y, month, coalesce(n, 0) AS x FROM cube LEFT JOIN counts USING (cell_x, cell_y, month)),
total AS (SELECT count(*)::DOUBLE AS size, avg(x) AS mean, stddev_pop(x) AS s FROM filled),
near AS (SELECT c.cell_x, c.cell_y, c.month, c.n, sum(f.x) AS near, count(*) AS m
  FROM counts c, (SELECT unnest([-1, 0, 1]) AS dx), (SELECT unnest([-1, 0, 1]) AS dy), (SELECT unnest([-1, 0, 1]) AS dm), filled f
  WHERE f.cell_x = c.cell_x + dx AND f.cell_y = c.cell_y + dy AND f.month = (c.month + to_months(dm))::DATE GROUP BY ALL)
SELECT cell_x, cell_y, month, n, (near - m * mean) / nullif(s * sqrt((size * m - m * m) / (size - 1)), 0) AS z FROM near, total""")
