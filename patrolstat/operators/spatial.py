"""Spatial operators: point-in-polygon imputation, area counts and centroids.

Spark has no containment test, so polygons are indexed by grid cell: each
feature's bounding box is exploded into cells, the features of one cell are
gathered into a small candidate array, and incident points equi-join on their
cell. The candidate table is derived from the boundary table alone (it does
not grow with the incidents), and its size is checked before it is broadcast;
beyond the limit the same join runs as a shuffle join. Containment itself is
ray casting in Spark higher-order functions, so nothing leaves the JVM.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstat.presets import LAYER_COLUMNS

# Broadcast the cell index only while it stays below these bounds.
MAX_BROADCAST_CELLS = 2_000_000
MAX_BROADCAST_VERTICES = 20_000_000


def _ring_sql(px: str, py: str, fn: str) -> str:
    """SQL over ring `r` (array of [lon, lat]) evaluating `fn` per edge (a, b)."""
    a = "r[i]"
    b = "r[(i + 1) % size(r)]"
    return fn.format(ax=f"{a}[0]", ay=f"{a}[1]", bx=f"{b}[0]", by=f"{b}[1]", px=px, py=py)


_CROSS = ("CASE WHEN ({ay} > {py}) <> ({by} > {py}) "
          "THEN {px} < ({bx} - {ax}) * ({py} - {ay}) / ({by} - {ay}) + {ax} ELSE false END")
_ON_EDGE = ("(({bx} - {ax}) * ({py} - {ay}) - ({by} - {ay}) * ({px} - {ax}) = 0 "
            "AND {px} BETWEEN least({ax}, {bx}) AND greatest({ax}, {bx}) "
            "AND {py} BETWEEN least({ay}, {by}) AND greatest({ay}, {by}))")


def contains_sql(polys: str, px: str, py: str) -> str:
    """SQL boolean: point (px, py) strictly inside multipolygon `polys`.

    An odd number of edge crossings over all rings of all parts is inside
    (so holes exclude); a point on any edge or vertex is not inside.
    """
    cross = _ring_sql(px, py, _CROSS)
    edge = _ring_sql(px, py, _ON_EDGE)
    n_cross = (f"aggregate({polys}, 0, (acc, p) -> acc + aggregate(p, 0, (acc2, r) -> acc2 + "
               f"CASE WHEN size(r) < 2 THEN 0 ELSE "
               f"size(filter(sequence(0, size(r) - 1), i -> {cross})) END))")
    on_edge = (f"exists({polys}, p -> exists(p, r -> size(r) >= 2 AND "
               f"exists(sequence(0, size(r) - 1), i -> {edge})))")
    return f"(({n_cross}) % 2 = 1 AND NOT ({on_edge}))"


def contains(polys: str, lon: str = "longitude", lat: str = "latitude") -> Column:
    return F.expr(contains_sql(polys, lon, lat))


def _cells(features: DataFrame, cell: float) -> DataFrame:
    """Explode every feature's bounding box into the grid cells it touches."""
    verts = F.flatten(F.flatten("polygons"))
    lons = F.transform(verts, lambda v: v[0])
    lats = F.transform(verts, lambda v: v[1])
    box = features.select(
        "*",
        F.floor(F.array_min(lons) / cell).alias("_x0"), F.floor(F.array_max(lons) / cell).alias("_x1"),
        F.floor(F.array_min(lats) / cell).alias("_y0"), F.floor(F.array_max(lats) / cell).alias("_y1"),
        F.size(verts).alias("_nv"))
    return (box
            .withColumn("cx", F.explode(F.sequence("_x0", "_x1")))
            .withColumn("cy", F.explode(F.sequence("_y0", "_y1")))
            .drop("_x0", "_x1", "_y0", "_y1"))


def cell_index(features: DataFrame, layers, cell: float = 0.01) -> DataFrame:
    """One row per grid cell with, per layer, the candidate features sorted by
    feature_pos: `cand_<layer>: array<struct<feature_pos, area_id, polygons>>`."""
    cells = _cells(features.where(F.col("layer").isin(*layers)), cell)
    cand = F.struct("feature_pos", "area_id", "polygons")
    aggs = [F.array_sort(F.collect_list(F.when(F.col("layer") == layer, cand))).alias(f"cand_{layer}")
            for layer in layers]
    aggs.append(F.sum("_nv").alias("_nv"))
    return cells.groupBy("cx", "cy").agg(*aggs)


def _maybe_broadcast(index: DataFrame) -> DataFrame:
    """Broadcast the cell index only when its measured size is bounded."""
    stats = index.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("_nv"), F.lit(0)).alias("v")).first()
    small = stats["n"] <= MAX_BROADCAST_CELLS and stats["v"] <= MAX_BROADCAST_VERTICES
    index = index.drop("_nv")
    return F.broadcast(index) if small else index


def spatial_impute(df: DataFrame, features: DataFrame,
                   layers=("ward", "community", "beat"), cell: float = 0.01) -> DataFrame:
    """Fill NULL area columns from the boundary feature that strictly contains
    the point; with several, the lowest feature_pos wins; no hit stays NULL.

    Only rows with a NULL area column and both coordinates get a join key,
    so complete rows pass through the (broadcast) join untouched and the row
    count never changes.
    """
    cols = {layer: LAYER_COLUMNS[layer] for layer in layers}
    index = _maybe_broadcast(cell_index(features, layers, cell))
    any_missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols.values()])
    need = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & any_missing
    keyed = df.withColumns({
        "cx": F.when(need, F.floor(F.col("longitude") / cell)),
        "cy": F.when(need, F.floor(F.col("latitude") / cell)),
    })
    joined = keyed.join(index, ["cx", "cy"], "left")
    fills = {}
    for layer, c in cols.items():
        hit = F.expr(f"try_element_at(filter(cand_{layer}, f -> "
                     f"{contains_sql('f.polygons', 'longitude', 'latitude')}), 1).area_id")
        fills[c] = F.coalesce(F.col(c), F.when(F.col("cx").isNotNull(), hit)).cast("int")
    out = joined.withColumns(fills)
    return out.select(*df.columns)


def boundary_centroids(features: DataFrame) -> DataFrame:
    """Vertex-mean centre and bounding box of each feature (closing vertices
    and holes included, so this is not the area centroid)."""
    verts = F.flatten(F.flatten("polygons"))
    lons = F.transform(verts, lambda v: v[0])
    lats = F.transform(verts, lambda v: v[1])
    n = F.size(verts)

    def mean(a):
        return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x) / n

    return features.select(
        "shape_id", "layer", "area_id",
        mean(lons).alias("center_lon"), mean(lats).alias("center_lat"),
        F.array_min(lons).alias("min_lon"), F.array_min(lats).alias("min_lat"),
        F.array_max(lons).alias("max_lon"), F.array_max(lats).alias("max_lat"))


def area_counts(incidents: DataFrame, features: DataFrame, layer: str = "community") -> DataFrame:
    """Incidents per boundary area, attached to every feature of the layer.

    The count is a partial + final aggregate on the area key; the result has
    one row per area id, so joining it to the features is small on both
    sides. Areas without incidents get NULL, or 0 on the district layer.
    """
    col = LAYER_COLUMNS[layer]
    counts = (incidents.where(F.col(col).isNotNull())
              .groupBy(F.col(col).alias("area_id")).agg(F.count(F.lit(1)).alias("n")))
    feats = features.where(F.col("layer") == layer).select("layer", "shape_id", "area_id", "name")
    out = feats.join(counts, "area_id", "left")
    n = F.coalesce("n", F.lit(0)) if layer == "district" else F.col("n")
    return out.select("layer", "shape_id", "area_id", "name", n.cast("bigint").alias("n"))


def area_profile(incidents: DataFrame, features: DataFrame, layer: str = "community") -> DataFrame:
    """Per boundary feature of a layer: incident count, arrest rate (3 dp),
    most common type (ties by name), vertex-mean centre, rank by count
    (ties by area id) and rank band. Areas without incidents have n 0 and
    NULL rate, type, rank and band."""
    from pyspark.sql import Window

    col = LAYER_COLUMNS[layer]
    base = incidents.where(F.col(col).isNotNull()).withColumn("area_id", F.col(col))
    # one aggregate over the incidents; both summaries read its small result
    groups = base.groupBy("area_id", "primary_type").agg(
        F.count(F.lit(1)).alias("_tn"), F.sum(F.col("arrest").cast("int")).alias("_as"),
        F.count("arrest").alias("_ac"))
    top = groups.where(F.col("primary_type").isNotNull()).groupBy("area_id").agg(
        F.min_by("primary_type", F.struct((-F.col("_tn")).alias("k"), F.col("primary_type").alias("t")))
        .alias("top_type"))
    stats = groups.groupBy("area_id").agg(
        F.sum("_tn").alias("n"), F.round(F.try_divide(F.sum("_as"), F.sum("_ac")), 3).alias("arrest_rate"))
    feats = features.where(F.col("layer") == layer)
    centres = boundary_centroids(feats).select("shape_id", "center_lon", "center_lat")
    out = (feats.select("shape_id", "area_id", "name").join(centres, "shape_id")
           .join(stats, "area_id", "left").join(top, "area_id", "left"))
    has = F.col("n").isNotNull()
    w = Window.orderBy(F.desc("_n_rank"), "area_id", "shape_id")
    out = out.withColumn("_n_rank", F.when(has, F.col("n")).otherwise(F.lit(-1)))
    rank = F.when(has, F.row_number().over(w))
    out = out.withColumn("rank", rank.cast("int"))
    band = (F.when(F.col("rank") <= 10, "1-10").when(F.col("rank") <= 25, "11-25")
            .when(F.col("rank") <= 50, "26-50").when(F.col("rank").isNotNull(), "51+"))
    return out.select("shape_id", "area_id", "name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                      "arrest_rate", "top_type", "center_lon", "center_lat", "rank", band.alias("band"))


def hexbin_counts(points: DataFrame, nx: int = 55, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Counts in non-empty hexagonal cells over the points' extent.

    The extent is cut into nx columns and floor(nx / sqrt 3) rows; a point
    goes to the nearer centre of two offset lattices under dx^2 + 3 dy^2 in
    cell units (ties to the integer lattice). One global min/max aggregate,
    then one grouped count: no per-point Python.
    """
    from patrolstat.operators.ranking import attach_scalar

    ny = int(nx // math.sqrt(3))
    ext = points.agg(F.min(lon).alias("_x0"), F.max(lon).alias("_x1"), F.min(lat).alias("_y0"), F.max(lat).alias("_y1"))
    p = attach_scalar(points.select(lon, lat), ext)
    sx = (F.col("_x1") - F.col("_x0")) / nx
    sy = (F.col("_y1") - F.col("_y0")) / ny
    # without any extent in a direction, all points lie in its first cell
    x = F.when(sx > 0, (F.col(lon) - F.col("_x0")) / F.nullif(sx, F.lit(0.0))).otherwise(0.0)
    y = F.when(sy > 0, (F.col(lat) - F.col("_y0")) / F.nullif(sy, F.lit(0.0))).otherwise(0.0)
    p = p.select("_x0", "_y0", sx.alias("_sx"), sy.alias("_sy"), x.alias("_x"), y.alias("_y"))
    ix1, iy1 = F.bround("_x", 0), F.bround("_y", 0)
    ix2, iy2 = F.floor("_x"), F.floor("_y")
    d1 = (F.col("_x") - ix1) ** 2 + 3.0 * (F.col("_y") - iy1) ** 2
    d2 = (F.col("_x") - ix2 - 0.5) ** 2 + 3.0 * (F.col("_y") - iy2 - 0.5) ** 2
    first = d1 <= d2
    cx = F.when(first, F.col("_x0") + ix1 * F.col("_sx")).otherwise(F.col("_x0") + (ix2 + 0.5) * F.col("_sx"))
    cy = F.when(first, F.col("_y0") + iy1 * F.col("_sy")).otherwise(F.col("_y0") + (iy2 + 0.5) * F.col("_sy"))
    return p.groupBy(cx.alias("cx"), cy.alias("cy")).agg(F.count(F.lit(1)).alias("n"))


def _reflect_targets(j, o, g):
    """Target indices i whose reflected source index reflect(i + o) is j."""
    direct = j - o
    low = -j - 1 - o
    high = 2 * g - j - 1 - o
    return F.array(
        F.when((direct >= 0) & (direct < g), direct),
        F.when((low >= 0) & (low < g) & (low + o < 0), low),
        F.when((high >= 0) & (high < g) & (high + o >= g), high))


def density_grid(points: DataFrame, box=None, g: int = 400, bandwidth: float = 0.04, blur_sigma: float = 3.5,
                 gamma: float = 0.45, truncate: float = 4.0, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Smoothed, normalised density raster over a box.

    Points are binned to the g x g cells (so the cost after one partial
    aggregate is bounded by the grid, not by the data). The Gaussian kernel
    estimate uses covariance bandwidth^2 times the points' sample
    covariance, truncated at `truncate` sigma, evaluated at cell centres by
    an offset join; the result is blurred by a separable Gaussian of
    `blur_sigma` cells with mirrored edges, divided by its maximum and
    raised to `gamma`.
    """
    from patrolstat.operators.ranking import attach_scalar
    from patrolstat.presets import DENSITY_BOX

    lat_min, lat_max, lon_min, lon_max = box or DENSITY_BOX
    dx, dy = (lon_max - lon_min) / g, (lat_max - lat_min) / g
    spark = points.sparkSession
    ix = F.least(F.greatest(F.floor((F.col(lon) - lon_min) / dx), F.lit(0)), F.lit(g - 1)).cast("int")
    iy = F.least(F.greatest(F.floor((F.col(lat) - lat_min) / dy), F.lit(0)), F.lit(g - 1)).cast("int")
    cells = points.groupBy(ix.alias("sx"), iy.alias("sy")).agg(F.count(F.lit(1)).alias("c"))
    cov = points.agg(F.var_samp(lon).alias("vxx"), F.var_samp(lat).alias("vyy"),
                     F.covar_samp(lon, lat).alias("vxy")).first()
    f2 = bandwidth ** 2
    a, b, c = ((cov[v] or 0.0) * f2 / s for v, s in (("vxx", dx ** 2), ("vxy", dx * dy), ("vyy", dy ** 2)))
    det = a * c - b * b
    if not det > 1e-12 * max(a * c, 1e-12):
        # a single point, or points on a line, have no spread in some direction: a round kernel of one cell
        a, b, c, det = 1.0, 0.0, 1.0, 1.0
    rx = int(math.ceil(truncate * math.sqrt(a)))
    ry = int(math.ceil(truncate * math.sqrt(c)))
    # kernel offsets in cell units within `truncate` Mahalanobis distance;
    # their number depends on the bandwidth in cells, not on the data. The
    # cell table is small, so adaptive execution would read it in one task;
    # spreading it over the task slots first spreads the kernel expansion.
    ox, oy = F.col("ox"), F.col("oy")
    m2 = (F.lit(c) * ox * ox - F.lit(2 * b) * ox * oy + F.lit(a) * oy * oy) / F.lit(det)
    slots = spark.sparkContext.defaultParallelism
    kde = (cells.repartition(slots, "sx", "sy")
           .withColumn("ox", F.explode(F.sequence(F.lit(-rx), F.lit(rx))))
           .withColumn("oy", F.explode(F.sequence(F.lit(-ry), F.lit(ry))))
           .withColumn("m2", m2)
           .where(F.col("m2") <= truncate ** 2)
           .select((F.col("sx") + ox).alias("ix"), (F.col("sy") + oy).alias("iy"),
                   (F.col("c") * F.exp(F.lit(-0.5) * F.col("m2"))).alias("v"))
           .where((F.col("ix") >= 0) & (F.col("ix") < g) & (F.col("iy") >= 0) & (F.col("iy") < g))
           .groupBy("ix", "iy").agg(F.sum("v").alias("v")))
    r = int(math.ceil(truncate * blur_sigma))
    weights = [math.exp(-0.5 * (o / blur_sigma) ** 2) for o in range(-r, r + 1)]
    norm = sum(weights)
    taps = F.array(*[F.struct(F.lit(o).alias("o"), F.lit(wt / norm).alias("k"))
                     for o, wt in zip(range(-r, r + 1), weights)])

    def blur(df, axis):
        j = F.col(axis)
        spread = (df.withColumn("_tap", F.explode(taps))
                  .withColumns({"o": F.col("_tap.o"), "k": F.col("_tap.k")})
                  .withColumn("_t", F.explode(_reflect_targets(j, F.col("o"), g))).where(F.col("_t").isNotNull()))
        other = "iy" if axis == "ix" else "ix"
        return (spread.groupBy(F.col("_t").alias(axis), other).agg(F.sum(F.col("v") * F.col("k")).alias("v")))

    blurred = blur(blur(kde, "ix"), "iy")
    top = blurred.agg(F.max("v").alias("_max"))
    spine = spark.range(g * g).select((F.col("id") % g).cast("int").alias("ix"),
                                      (F.floor(F.col("id") / g)).cast("int").alias("iy"))
    full = spine.join(blurred, ["ix", "iy"], "left")
    out = attach_scalar(full, top)
    dens = F.when(F.col("_max") > 0, F.pow(F.coalesce(F.col("v"), F.lit(0.0)) / F.col("_max"), gamma)).otherwise(0.0)
    return out.select("ix", "iy", dens.alias("density"))
