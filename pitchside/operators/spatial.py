"""Joins between points (places) and anchors (stadiums).

Anchors are a small dimension, but their number is checked before a plan
that depends on it being small is chosen. Up to ``MAX_INLINE_ANCHORS``
anchors are read once and inlined as a constant array, so the box test, the
radius test and the nearest-anchor search are per-row expressions: points
are neither joined nor shuffled. Beyond that bound the range tests cover
each anchor's box with grid cells and equi-join on the cell, and the
nearest-anchor search widens a grid until every location is settled exactly;
nothing is broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.columns import (KM_PER_DEGREE, haversine_km, in_box,
                                         nan_to_null)

MAX_INLINE_ANCHORS = 1_000


def inline_anchors(anchors: DataFrame) -> Column | None:
    """The anchors as a constant array of (anchor_id, stadium, lat, lng)
    structs, or None when there are more than ``MAX_INLINE_ANCHORS``."""
    rows = (anchors.select("anchor_id", "name", "lat", "lng")
            .limit(MAX_INLINE_ANCHORS + 1).collect())
    if len(rows) > MAX_INLINE_ANCHORS:
        return None
    if not rows:
        return F.array().cast("array<struct<anchor_id:bigint,stadium:string,"
                              "lat:double,lng:double>>")
    return F.array(*[
        F.struct(F.lit(r["anchor_id"]).cast("bigint").alias("anchor_id"),
                 F.lit(r["name"]).cast("string").alias("stadium"),
                 F.lit(float(r["lat"])).alias("lat"), F.lit(float(r["lng"])).alias("lng"))
        for r in rows])


def _anchor_cells(anchors: DataFrame, half_lat: Column, half_lng: Column,
                  cell_deg: float) -> DataFrame:
    """One row per (anchor, grid cell) the anchor's box touches."""
    return (anchors
            .withColumn("_c_lat", F.explode(F.sequence(
                F.floor((F.col("lat") - half_lat) / cell_deg),
                F.floor((F.col("lat") + half_lat) / cell_deg))))
            .withColumn("_c_lng", F.explode(F.sequence(
                F.floor((F.col("lng") - half_lng) / cell_deg),
                F.floor((F.col("lng") + half_lng) / cell_deg)))))


def _point(lat: str, lng: str) -> tuple[Column, Column]:
    return nan_to_null(F.col(lat)), nan_to_null(F.col(lng))


def in_any_box(table: Column, lat: str, lng: str, km: float) -> Column:
    """True when the point lies in the box of some inlined anchor."""
    p_lat, p_lng = _point(lat, lng)
    return F.coalesce(F.exists(table, lambda a: in_box(p_lat, p_lng, a["lat"], a["lng"], km)),
                      F.lit(False))


def in_any_circle(table: Column, lat: str, lng: str, km: float) -> Column:
    """True when the point lies within ``km`` (haversine) of some inlined anchor."""
    p_lat, p_lng = _point(lat, lng)
    return F.coalesce(F.exists(table, lambda a: haversine_km(p_lat, p_lng, a["lat"], a["lng"])
                               <= km), F.lit(False))


def within_range(points: DataFrame, anchors: DataFrame, km: float = 10.0,
                 lat: str = "latitude", lng: str = "longitude",
                 table: Column | None = None) -> DataFrame:
    """Points inside the inclusive ±km box of at least one anchor (a semi join).

    Rows with a null or NaN coordinate never match. Each input row is kept at
    most once, however many boxes hold it.
    """
    table = table if table is not None else inline_anchors(anchors)
    if table is not None:
        return points.where(in_any_box(table, lat, lng, km))
    p_lat, p_lng = _point(lat, lng)
    cell = 2 * km / KM_PER_DEGREE
    cells = _anchor_cells(
        anchors, F.lit(km / KM_PER_DEGREE),
        F.lit(km) / (KM_PER_DEGREE * F.cos(F.radians("lat"))), cell)
    cells = cells.select("_c_lat", "_c_lng", F.col("lat").alias("_a_lat"),
                         F.col("lng").alias("_a_lng"))
    keyed = (points.withColumn("_c_lat", F.floor(p_lat / cell))
             .withColumn("_c_lng", F.floor(p_lng / cell)))
    cond = ((keyed["_c_lat"] == cells["_c_lat"]) & (keyed["_c_lng"] == cells["_c_lng"])
            & in_box(p_lat, p_lng, cells["_a_lat"], cells["_a_lng"], km))
    return keyed.join(cells, cond, "left_semi").drop("_c_lat", "_c_lng")


def within_radius(points: DataFrame, anchors: DataFrame, km: float = 10.0,
                  lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    """Every (point, anchor) pair at most ``km`` apart by haversine distance.

    Adds ``anchor_id``, ``stadium`` and ``distance_km``; a point near two
    anchors gives two rows.
    """
    p_lat, p_lng = _point(lat, lng)
    table = inline_anchors(anchors)
    if table is not None:
        near = F.filter(F.transform(table, lambda a: F.struct(
            a["anchor_id"].alias("anchor_id"), a["stadium"].alias("stadium"),
            haversine_km(p_lat, p_lng, a["lat"], a["lng"]).alias("distance_km"))),
            lambda m: m["distance_km"] <= km)
        return (points.withColumn("_m", F.explode(near))
                .select("*", "_m.anchor_id", "_m.stadium", "_m.distance_km").drop("_m"))
    # The circle lies inside the box widened by 2%, so the grid join on the
    # widened box finds every candidate; the exact distance decides. Boxes are
    # laid out a turn to the west and to the east as well, to cross 180°.
    wide = km * 1.02
    cell = 2 * wide / KM_PER_DEGREE
    turned = (anchors.withColumn("_a_lng", F.col("lng"))
              .withColumn("lng", F.explode(F.array(*[F.col("lng") + turn for turn in (-360.0, 0.0, 360.0)]))))
    cells = _anchor_cells(
        turned, F.lit(wide / KM_PER_DEGREE),
        F.least(F.lit(wide) / (KM_PER_DEGREE * F.abs(F.cos(F.radians("lat")))), F.lit(180.0)), cell)
    cells = cells.select("_c_lat", "_c_lng", "anchor_id", F.col("name").alias("stadium"),
                         F.col("lat").alias("_a_lat"), "_a_lng").distinct()
    keyed = (points.withColumn("_c_lat", F.floor(p_lat / cell))
             .withColumn("_c_lng", F.floor(p_lng / cell)))
    pairs = keyed.join(cells, ["_c_lat", "_c_lng"], "inner").drop("_c_lat", "_c_lng")
    return (pairs.withColumn("distance_km", haversine_km(p_lat, p_lng, "_a_lat", "_a_lng"))
            .where(F.col("distance_km") <= km).drop("_a_lat", "_a_lng"))


def nearest_anchor(points: DataFrame, anchors: DataFrame,
                   lat: str = "latitude", lng: str = "longitude",
                   table: Column | None = None) -> DataFrame:
    """Tag each point with its nearest anchor over all anchors, however far.

    Adds ``anchor_id``, ``stadium`` and ``distance_km``; the lowest anchor_id
    wins ties; a null or NaN coordinate gives nulls. The inlined anchors are
    scanned per row, so the points keep their partitioning.
    """
    table = table if table is not None else inline_anchors(anchors)
    if table is None:
        return _nearest_by_grid(points, anchors, lat, lng)
    p_lat, p_lng = _point(lat, lng)
    best = F.array_min(F.transform(table, lambda a: F.struct(
        haversine_km(p_lat, p_lng, a["lat"], a["lng"]).alias("d"),
        a["anchor_id"].alias("anchor_id"), a["stadium"].alias("stadium"))))
    known = p_lat.isNotNull() & p_lng.isNotNull()
    return (points.withColumn("_best", F.when(known, best))
            .withColumn("anchor_id", F.col("_best.anchor_id"))
            .withColumn("stadium", F.col("_best.stadium"))
            .withColumn("distance_km", F.col("_best.d"))
            .drop("_best"))


# First grid cell size, in degrees, of the nearest search over long anchor lists.
GRID_START_DEG = 1.0


def _edge_bound_km(lat: Column, lng: Column, cell: float) -> Column:
    """A lower bound of the distance from a location to any point outside
    the 3×3 block of cells around it.

    Leaving the block means crossing a latitude edge (at least the meridian
    arc to it) or a longitude edge (at least the cross-track distance to that
    meridian's great circle, ``asin(|sin Δλ|·cos φ)``); an edge beyond a pole,
    or a block spanning every longitude, sets no bound on that side.
    """
    from pitchside.functions.columns import EARTH_RADIUS_KM

    far = F.lit(1e9)
    ci, cj = F.floor(lat / cell), F.floor(lng / cell)
    lo_lat, hi_lat = (ci - 1) * cell, (ci + 2) * cell
    km_lat = F.least(
        F.when(lo_lat > -90, F.radians(lat - lo_lat) * EARTH_RADIUS_KM).otherwise(far),
        F.when(hi_lat < 90, F.radians(hi_lat - lat) * EARTH_RADIUS_KM).otherwise(far))

    def cross_track(edge: Column) -> Column:
        return EARTH_RADIUS_KM * F.asin(
            F.abs(F.sin(F.radians(lng - edge))) * F.cos(F.radians(lat)))

    if 3 * cell >= 360:
        km_lng = far
    else:
        km_lng = F.least(cross_track((cj - 1) * cell), cross_track((cj + 2) * cell))
    return F.least(km_lat, km_lng)


def _turned(targets: DataFrame, cell: float) -> DataFrame:
    """Targets near 180° once more on its other side, so that blocks of cells reach across it."""
    turned = F.explode(F.array(*[F.col("_t_lng") + turn for turn in (-360.0, 0.0, 360.0)]))
    return targets.withColumn("_t_lng_s", turned).where(F.abs("_t_lng_s") <= 180 + 2 * cell)


def nearest_targets(locations: DataFrame, targets: DataFrame, keys: list[str], tag: list[str],
                    start_deg: float = GRID_START_DEG) -> DataFrame:
    """Exact nearest target of each location among those with equal ``keys``, whatever their number.

    ``locations`` has distinct ``keys``, ``_lat`` and ``_lng``; ``targets`` has ``keys``, ``_t_lat``, ``_t_lng``
    and the ``tag`` columns, which are returned with ``distance_km`` and decide between equal distances.
    Coordinates aren't null. Locations without a target of their keys give no row.

    Locations meet the targets in the 3×3 block of grid cells around them. A location is settled when its best
    candidate is closer than any point outside the block can be; the others retry with cells four times wider,
    until a block holds every target. So a key with very many targets is spread over as many cells as they lie
    in. Pending locations are checkpointed between the steps.
    """
    from pitchside.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(locations.sparkSession)
    place, found, cell = [*keys, "_lat", "_lng"], [], start_deg
    # A location whose keys have no target at all would stay pending to the end.
    pending = (locations.join(targets.select(*keys).distinct(), keys, "left_semi") if keys else locations).checkpoint()
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    while not pending.isEmpty():
        wanted = targets.join(pending.select(*keys).distinct(), keys, "left_semi") if keys else targets
        near = (_turned(wanted, cell).withColumn("_di", F.explode(around)).withColumn("_dj", F.explode(around))
                .withColumn("_ci", F.floor(F.col("_t_lat") / cell) + F.col("_di"))
                .withColumn("_cj", F.floor(F.col("_t_lng_s") / cell) + F.col("_dj")))
        keyed = (pending.withColumn("_ci", F.floor(F.col("_lat") / cell))
                 .withColumn("_cj", F.floor(F.col("_lng") / cell)))
        best = keyed.join(near, [*keys, "_ci", "_cj"]).groupBy(*place).agg(F.min(F.struct(
            haversine_km("_lat", "_lng", "_t_lat", "_t_lng").alias("distance_km"), *tag)).alias("_best"))
        # Settled rows are read again by the next step, so they are kept rather than computed twice.
        done = best.where((F.col("_best.distance_km") < _edge_bound_km(F.col("_lat"), F.col("_lng"), cell))
                          | F.lit(cell >= 256)).checkpoint()
        found.append(done)
        if cell >= 256:
            break
        matches = [F.col(f"p.{c}") == F.col(f"d.{c}") for c in place]
        pending = pending.alias("p").join(done.alias("d"), matches, "left_anti").checkpoint()
        cell *= 4
    if not found:
        found = [locations.limit(0).crossJoin(targets.limit(0).select(F.struct(F.lit(0.0).alias("distance_km"), *tag).alias("_best")))]
    return reduce(DataFrame.unionByName, found).select(*place, "_best.*")


def _nearest_by_grid(points: DataFrame, anchors: DataFrame, lat: str, lng: str) -> DataFrame:
    """Exact nearest anchor for anchor lists too large to inline."""
    p_lat, p_lng = _point(lat, lng)
    locations = (points.select(p_lat.alias("_lat"), p_lng.alias("_lng"))
                 .where(F.col("_lat").isNotNull() & F.col("_lng").isNotNull()).dropDuplicates())
    targets = anchors.select("anchor_id", F.col("name").alias("stadium"), F.col("lat").alias("_t_lat"), F.col("lng").alias("_t_lng"))
    found = nearest_targets(locations, targets, [], ["anchor_id", "stadium"])
    tagged = points.withColumn("_lat", p_lat).withColumn("_lng", p_lng)
    return (tagged.join(found, ["_lat", "_lng"], "left")
            .select(*points.columns, "anchor_id", "stadium", "distance_km"))
