"""Tables behind the city maps, as `(spark, tables_dir)` jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstat.operators import cleaning as C
from patrolstat.operators import spatial as S
from patrolstat.operators.ranking import sample_rows
from patrolstat.plans.tables import clean, features
from patrolstat.session import scratch_path

LAYER_CAPS = {"all": 80_000, "violent": 25_000, "night": 20_000}
LAYER_SEEDS = {"all": 42, "violent": 7, "night": 3}


def point_layers_of(incidents: DataFrame, caps=None) -> DataFrame:
    """Seeded samples of located incidents for the all, violent and night
    layers: exactly min(cap, eligible) distinct incidents per layer."""
    caps = {**LAYER_CAPS, **(caps or {})}
    base = C.segment_flags(C.filter_city_box(incidents, "map"))
    eligible = {"all": base, "violent": base.where("is_violent"), "night": base.where("is_night")}
    out = None
    for layer, rows in eligible.items():
        part = sample_rows(rows, caps[layer], LAYER_SEEDS[layer]).select(
            F.lit(layer).alias("layer"), "id", "latitude", "longitude", "primary_type")
        out = part if out is None else out.unionByName(part)
    return out


def point_layers(spark, tables_dir):
    return point_layers_of(clean(spark, tables_dir))


def area_profile(spark, tables_dir):
    inc = C.filter_city_box(clean(spark, tables_dir), "map")
    return S.area_profile(inc, features(spark, tables_dir), "community")


def hexbin_counts(spark, tables_dir, nx: int = 55):
    return S.hexbin_counts(C.filter_city_box(clean(spark, tables_dir), "density"), nx)


def density_grid(spark, tables_dir, g: int = 400):
    return S.density_grid(C.filter_city_box(clean(spark, tables_dir), "density"), g=g)


def run_map_feeds(spark, tables_dir, out_dir: str | None = None, g: int = 400) -> DataFrame:
    """Write every table behind the maps (area profiles, counts per boundary
    layer, point layers and the density raster) into a new folder and
    return (table, rows, path). The analysis table is checkpointed once and
    shared by all outputs."""
    from patrolstat.session import materialise

    out_dir = out_dir or scratch_path(spark, "map_feeds", uuid.uuid4().hex)
    inc = materialise(clean(spark, tables_dir))
    feats = materialise(features(spark, tables_dir))
    in_map = C.filter_city_box(inc, "map")
    in_density = C.filter_city_box(inc, "density")
    tables = {"area_profile": S.area_profile(in_map, feats, "community"),
              "point_layers": point_layers_of(inc),
              "density_grid": S.density_grid(in_density, g=g),
              "hexbin_counts": S.hexbin_counts(in_density)}
    for layer in ("district", "ward", "community", "beat"):
        tables[f"area_counts_{layer}"] = S.area_counts(inc, feats, layer)
    rows = []
    for name, df in tables.items():
        path = f"{out_dir}/{name}"
        df.write.parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "table string, rows bigint, path string")


def map_feeds(spark, tables_dir):
    return run_map_feeds(spark, tables_dir)
