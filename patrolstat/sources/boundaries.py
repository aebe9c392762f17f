"""Boundary shapes: GeoJSON files or geometry text to typed multipolygon rows."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.functions.text import whole_number
from patrolstat.presets import BOUNDARY_KEY_PARTS, BOUNDARY_KEYS

log = logging.getLogger(__name__)

POLYGON = "array<array<array<double>>>"
MULTIPOLYGON = "array<array<array<array<double>>>>"


FEATURES = "struct<features:array<struct<id:bigint,geometry:string,properties:map<string,string>>>>"


def boundary_features(shapes: DataFrame) -> DataFrame:
    """One row per usable boundary feature.

    Keeps rows whose key parses to a whole number other than 0 and whose
    geometry is a non-empty Polygon or MultiPolygon; a Polygon is lifted to a
    one-part MultiPolygon. `polygons` nests polygon, ring, vertex, (lon, lat).
    `feature_pos` is the 0-based position within the layer by shape_id, other
    features included, unless `shapes` has it already. It decides between
    overlapping features.
    """
    if "feature_pos" not in shapes.columns:
        by_id = Window.partitionBy("layer").orderBy("shape_id")
        shapes = shapes.withColumn("feature_pos", F.row_number().over(by_id) - 1)
    gtype = F.get_json_object("geometry", "$.type")
    coords = F.get_json_object("geometry", "$.coordinates")
    polys = (F.when(gtype == "Polygon", F.array(F.from_json(coords, POLYGON)))
             .when(gtype == "MultiPolygon", F.from_json(coords, MULTIPOLYGON)))
    # drop empty rings and polygons so an empty geometry has no parts
    polys = F.filter(F.transform(polys, lambda p: F.filter(p, lambda r: F.size(r) > 0)),
                     lambda p: F.size(p) > 0)
    return (shapes
            .select("shape_id", "layer", whole_number("area_key").alias("area_id"),
                    "name", F.col("feature_pos").cast("int").alias("feature_pos"), polys.alias("polygons"))
            .where(F.col("area_id").isNotNull() & (F.col("area_id") != 0)
                   & F.col("polygons").isNotNull() & (F.size("polygons") > 0)))


def key_property(layer: str, names: list[str]) -> str:
    """The property that holds the area key: the layer's own name for it, else the first that sounds like one."""
    lower = {name.lower(): name for name in reversed(names)}
    for known in BOUNDARY_KEYS[layer]:
        if known in lower:
            return lower[known]
    for name in names:
        if any(part in name.lower() for part in BOUNDARY_KEY_PARTS):
            return name
    raise ValueError(f"the {layer} boundaries have no property for the area key: {names}")


def read_boundary_files(spark: SparkSession, folder: str, layers=tuple(BOUNDARY_KEYS)) -> DataFrame:
    """The features of `<layer>.geojson` in `folder` for each layer, as rows for `boundary_features`.

    The key property of a file is found by name and logged. A missing file is an error that names it.
    """
    tables = []
    for layer in layers:
        path = f"{folder}/{layer}.geojson"
        try:
            text = spark.read.text(path, wholetext=True)
        except AnalysisException as error:
            raise FileNotFoundError(f"the boundary file of layer {layer} is missing: {path}") from error
        features = text.select(F.posexplode(F.from_json("value", FEATURES)["features"]).alias("feature_pos", "feature")) \
            .select("feature_pos", "feature.*")
        names = features.select("feature_pos", F.posexplode(F.map_keys("properties")).alias("at", "name")) \
            .groupBy("name").agg(F.min(F.struct("feature_pos", "at")).alias("place")).orderBy("place")
        names = [r["name"] for r in names.collect()]  # a few per file
        key = key_property(layer, names)
        log.info("layer %s: area key in property %s", layer, key)
        called = next((n for n in names if n.lower() == "name"), None)
        tables.append(features.select(
            F.col("id").alias("shape_id"), F.lit(layer).alias("layer"), F.col("properties")[key].alias("area_key"),
            (F.col("properties")[called] if called else F.lit(None).cast("string")).alias("name"), "geometry", "feature_pos"))
    out = tables[0]
    for table in tables[1:]:
        out = out.union(table)
    return out
