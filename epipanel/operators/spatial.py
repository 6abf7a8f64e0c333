"""Joins by distance on the globe."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.session import ship_by_value

ship_by_value(__name__)

EARTH_KM = 6371.0
# Cells below this size would only cost rows.
_LEAST_CELL_KM = 0.001
_AXES = ("x", "y", "z")
# Areas are summed in blocks of so many cells along each axis, and so many values of each place at a time.
_BLOCK_CELLS = 3
_VALUES_AT_ONCE = 128
# Distances that a task holds at once.
_PAIRS_AT_ONCE = 4_000_000


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(other_lon - lon) / 2), 2)
    return F.asin(F.sqrt(F.least(half, F.lit(1.0)))) * (2 * EARTH_KM)


def cubes(radius_km: float, lat: str, lon: str) -> dict[str, Column]:
    """The cube in space that holds a place; places within the radius are in the same cube or next to it.

    The edge is the straight line that spans the radius.  Unlike cells of latitude and
    longitude, cubes need no care at the poles or the date line.
    """
    if radius_km < 0:
        raise ValueError(f"radius must not be negative, got {radius_km}")
    angle = min(radius_km / EARTH_KM, math.pi)
    edge = max(2 * EARTH_KM * math.sin(angle / 2) * (1 + 1e-9), _LEAST_CELL_KM)
    a, b = F.radians(lat), F.radians(lon)
    space = {"x": F.cos(a) * F.cos(b), "y": F.cos(a) * F.sin(b), "z": F.sin(a)}
    return {axis: F.floor(v * EARTH_KM / edge) for axis, v in space.items()}


def places_within(places: DataFrame, radius_km: float, key: str = "uid", lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Pairs (``key``, ``near``) of places at most ``radius_km`` apart, each place with itself included.

    The join is an equi-join on the cube; distances are only computed inside neighbouring cubes.
    """
    space = cubes(radius_km, lat, lon)
    placed = places.select(key, lat, lon, *(cube.alias(axis) for axis, cube in space.items()))
    around = placed.withColumns({"dx": F.explode(F.sequence(F.lit(-1), F.lit(1)))})
    for axis in ("dy", "dz"):
        around = around.withColumn(axis, F.explode(F.sequence(F.lit(-1), F.lit(1))))
    around = around.select(
        F.col(key).alias("near"), F.col(lat).alias("near_lat"), F.col(lon).alias("near_lon"),
        *((F.col(axis) + F.col(f"d{axis}")).alias(axis) for axis in space),
    )
    apart = distance_km(F.col(lat), F.col(lon), F.col("near_lat"), F.col("near_lon"))
    return placed.join(around, list(space)).where(apart <= radius_km).select(key, "near")


def dealt_to_blocks(places: DataFrame, radius_km: float) -> tuple[DataFrame, list[str]]:
    """Each place once for every block of cubes that it or a place within the radius lies in, and the block's columns."""
    placed = places.withColumns(cubes(radius_km, "lat", "lon"))
    for axis in _AXES:
        blocks = F.array_distinct(F.array(*[F.floor((F.col(axis) + step) / _BLOCK_CELLS) for step in (-1, 0, 1)]))
        placed = placed.withColumn(f"block_{axis}", F.explode(blocks))
    return placed, [f"block_{axis}" for axis in _AXES]


def chained_within(places: DataFrame, radius_km: float, keys: list[str]) -> DataFrame:
    """Links (``a``, ``b``) that join the same places as those between all places at most ``radius_km`` apart.

    Only places with equal ``keys`` are linked; ``places`` has a ``node`` (a whole number), ``lat`` and ``lon``.
    Pairs grow with the square of the places in an area.  A block links each of its places to the
    smallest one that chains of near places reach inside it, so links grow with the places.
    """
    def chain(rows: pa.Table) -> pa.Table:
        node, lat, lon = rows["node"].to_numpy(), np.radians(rows["lat"].to_numpy()), np.radians(rows["lon"].to_numpy())
        first, left = node.copy(), np.arange(len(node))
        while len(left):
            group, ahead, left = [left[:1]], left[:1], left[1:]
            while len(ahead) and len(left):
                some, ahead = np.split(ahead, [min(len(ahead), max(1, _PAIRS_AT_ONCE // len(left)))])
                near = within(lat, lon, some, left, radius_km).any(axis=0)
                group.append(left[near])
                ahead, left = np.concatenate([ahead, left[near]]), left[~near]
            members = np.concatenate(group)
            first[members] = node[members].min()
        return pa.table({"a": node, "b": first})

    placed, blocks = dealt_to_blocks(places, radius_km)
    return placed.groupBy(*keys, *blocks).applyInArrow(chain, "a long, b long").where("a != b")


def within(lat: np.ndarray, lon: np.ndarray, some: np.ndarray, others: np.ndarray, radius_km: float) -> np.ndarray:
    """Which of the ``others`` (columns) are near each of ``some`` (rows), all given by their positions in radians."""
    a, b = lat[some][:, None], lat[others]
    half = np.sin((b - a) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin((lon[others] - lon[some][:, None]) / 2) ** 2
    return np.arcsin(np.sqrt(np.minimum(half, 1.0))) * (2 * EARTH_KM) <= radius_km


def sums_within(places: DataFrame, radius_km: float) -> DataFrame:
    """For each place and position of ``values``: sums over all places at most ``radius_km`` away, itself included.

    ``places`` has ``uid`` (unique), ``lat``, ``lon``, ``weight`` and ``values``, an array as long in
    every row.  The result has ``uid``, ``at`` (the position), ``places`` (how many have a weight and
    a value there), and the sums of their ``weight`` and ``value``, null if there are none.

    The number of pairs grows with the square of the places in an area, so no row is made for a
    pair.  Each place is sent once to every block of cubes that it can count for, and a block
    adds up its places there.
    """
    placed, keys = dealt_to_blocks(places, radius_km)
    starts = F.sequence(F.lit(0), F.greatest(F.size("values") - 1, F.lit(0)), F.lit(_VALUES_AT_ONCE))
    placed = placed.withColumn("start", F.explode(starts)).withColumn(
        "values", F.slice("values", F.col("start") + 1, F.lit(_VALUES_AT_ONCE)))

    def add_up(rows: pa.Table) -> pa.Table:
        numbers = {c: rows[c].to_numpy() for c in ("uid", "lat", "lon", *_AXES)}
        uid, lat, lon = numbers["uid"], np.radians(numbers["lat"]), np.radians(numbers["lon"])
        cube = np.column_stack([numbers[axis] for axis in _AXES])
        block = np.array([rows[key][0].as_py() for key in keys])
        own = (cube // _BLOCK_CELLS == block).all(axis=1)
        flat = pa.concat_arrays([chunk.flatten() for chunk in rows["values"].chunks])
        there = flat.is_valid().to_numpy(zero_copy_only=False).reshape(len(uid), -1)
        there = there & rows["weight"].is_valid().to_numpy()[:, None]
        value = np.where(there, flat.to_numpy(zero_copy_only=False).reshape(there.shape), 0.0)
        weight = np.where(there, rows["weight"].to_numpy()[:, None], 0.0)
        odd = ~np.isfinite(value)  # must not reach places further away
        value, there = np.where(odd, 0.0, value), there.astype(float)
        found = []
        for middle in np.unique(cube[own], axis=0):
            near = np.flatnonzero((np.abs(cube - middle) <= 1).all(axis=1))
            mine = np.flatnonzero((cube == middle).all(axis=1))
            for some in np.array_split(mine, math.ceil(len(mine) * len(near) / _PAIRS_AT_ONCE)):
                close = within(lat, lon, some, near, radius_km).astype(float)
                total = close @ value[near]
                if odd[near].any():
                    total[close @ odd[near] > 0] = np.nan
                found.append((uid[some], close @ there[near], close @ weight[near], total))
        width, start = there.shape[1], rows["start"][0].as_py()
        if not found:
            return pa.table({c: pa.array([], t) for c, t in kinds.items()})
        uids, counts, weights, totals = (np.concatenate(part) for part in zip(*found, strict=True))
        none = counts.ravel() == 0
        columns = (
            np.repeat(uids, width), np.tile(np.arange(start, start + width), len(uids)), counts.ravel().astype(np.int64))
        sums = (pa.array(weights.ravel(), mask=none), pa.array(totals.ravel(), mask=none))
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=False)] + list(sums), names=list(kinds))

    kinds = {"uid": pa.int64(), "at": pa.int32(), "places": pa.int64(), "weight": pa.float64(), "value": pa.float64()}
    return placed.groupBy(*keys, "start").applyInArrow(add_up, "uid long, at int, places long, weight double, value double")
