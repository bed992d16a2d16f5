"""Exact k-nearest-neighbour search in low dimensions, without a cross join of queries and donors.

Donors are indexed in a hierarchical grid that stores each cell's count and bounding box, refined until no
cell exceeds the leaf size. All queries traverse the grid together, with one equi-join per level, pruning
cells that cannot contain a nearest neighbour. Each query is therefore compared with only a few dozen cells
and donors, whether it lies in a dense region or far outside the data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, least, shiftright, struct, when

from skyloom.functions.basics import alias_columns
from skyloom.operators.groups import broadcast_if_small, get_top_n_per_group
from skyloom.workspace import materialize

_GRID_BITS = 48
_BITS_PER_ATTEMPT = 12
_DONORS_PER_LEAF_AND_NEIGHBOUR = 12

# Distances equal to six decimal places are treated as ties.
_RESOLUTION = 1e6


def _closeness(deltas: Sequence[str], compare_squares: bool) -> Column:
    """Return the scaled, rounded distance for ranking donors. It is monotonic in each absolute delta, so box bounds hold."""
    squared_distance = " + ".join(f"({delta}) * ({delta})" for delta in deltas)
    return expr(
        f"rint({_RESOLUTION}d * {'' if compare_squares else 'sqrt'}({squared_distance}))"
    )


def _with_grid_coordinates(donors_df: DataFrame, dimensions: range) -> DataFrame:
    """Add ``_grid{d}``, each donor's coordinates on the finest grid, using the same scale for every axis."""
    extent = donors_df.selectExpr(
        *[f"struct(min(_at{d}), max(_at{d}))" for d in dimensions]
    ).first()
    ranges = [(low or 0.0, high or 0.0) for low, high in extent]
    scale = (2**_GRID_BITS - 1) / (max(high - low for low, high in ranges) or 1.0)
    return donors_df.withColumns(
        {
            f"_grid{d}": floor((col(f"_at{d}") - ranges[d][0]) * scale)
            for d in dimensions
        }
    )


def _build_grid_cells(
    donors_df: DataFrame,
    keys: Sequence[str],
    dimensions: range,
    bits_per_level: int,
    leaf_size: int,
) -> tuple[DataFrame, list[Row]]:
    """Return grid cells by resolution (``_bits`` per axis) and level stats down to the first within ``leaf_size``."""
    cell_coords = [
        expr(f"shiftright(_grid{d}, {_GRID_BITS} - _bits) as _child{d}")
        for d in dimensions
    ]
    bbox = [
        expr(f"{bound}(_at{d}) as _{bound}{d}")
        for d in dimensions
        for bound in ("min", "max")
    ]
    aggregates = {
        "n_cells": F.count("*"),
        "n_donors": F.sum("_donors"),
        "fullest": F.max("_donors"),
    }
    for max_bits in range(_BITS_PER_ATTEMPT, _GRID_BITS + 1, _BITS_PER_ATTEMPT):
        exploded_df = donors_df.withColumn(
            "_bits",
            expr(f"explode(sequence({bits_per_level}, {max_bits}, {bits_per_level}))"),
        )
        cells_df = materialize(
            exploded_df.groupBy(*keys, "_bits", *cell_coords).agg(
                F.count("*").alias("_donors"), *bbox
            )
        )
        levels = sorted(
            cells_df.groupBy(col("_bits").alias("bits"))
            .agg(*alias_columns(aggregates))
            .collect()
        )
        n_oversized_levels = sum(level.fullest > leaf_size for level in levels)
        if not levels or n_oversized_levels < len(levels):
            break
    return cells_df, levels[: n_oversized_levels + 1]


def find_nearest_neighbours(
    queries_df: DataFrame,
    donors_df: DataFrame,
    keys: Sequence[str],
    axes: Sequence[str],
    count: int,
    tie_order: Sequence[str],
    compare_squares: bool = False,
) -> DataFrame:
    """Find the ``count`` nearest donors with matching ``keys`` for each distinct query point.

    Returns ``keys``, the query's ``axes``, the Euclidean ``distance`` and the donor row as a ``donor`` struct.
    Distances, or their squares, are compared to six decimal places, with ties broken by ``tie_order``.
    Coordinates must be finite.
    """
    dimensions = range(len(axes))
    point_keys = [*keys, *axes]
    bits_per_level = max(1, 4 // len(axes))
    cell_keys = [f"_cell{d}" for d in dimensions]

    # At most ``count`` donors at the same point can be selected, so drop the rest up front.
    eligible_df = get_top_n_per_group(donors_df, point_keys, tie_order, count)
    coords = [col(axis).alias(f"_at{d}") for d, axis in enumerate(axes)]
    indexed_df = _with_grid_coordinates(
        materialize(eligible_df.select(*keys, *coords, struct("*").alias("donor"))),
        dimensions,
    )
    cells_df, levels = _build_grid_cells(
        indexed_df,
        keys,
        dimensions,
        bits_per_level,
        _DONORS_PER_LEAF_AND_NEIGHBOUR * count,
    )

    bbox_deltas = [
        (f"_min{d} - `{axis}`", f"`{axis}` - _max{d}") for d, axis in enumerate(axes)
    ]
    min_distance = _closeness(
        [f"greatest({below}, {above}, 0d)" for below, above in bbox_deltas],
        compare_squares,
    )
    max_distance = _closeness(
        [f"least({below}, {above})" for below, above in bbox_deltas], compare_squares
    )
    search_radius = F.min(when(col("_donors") >= count, max_distance)).over(
        Window.partitionBy(*point_keys)
    )
    within_radius = min_distance <= col("_reach")

    # Query rows are small but expensive to process, so repartition across all cores regardless of data size.
    parallelism = queries_df.sparkSession.sparkContext.defaultParallelism
    frontier_df = (
        queries_df.select(*point_keys).repartition(parallelism, *point_keys).distinct()
    )
    frontier_df = frontier_df.selectExpr(
        "*", "double('infinity') as _reach", *[f"0L as {name}" for name in cell_keys]
    )
    for level in levels:
        parent_coords = {
            name: shiftright(f"_child{d}", bits_per_level)
            for d, name in enumerate(cell_keys)
        }
        children_df = cells_df.filter(col("_bits") == level.bits).withColumns(
            parent_coords
        )
        frontier_df = (
            frontier_df.join(
                broadcast_if_small(children_df, level.n_cells), [*keys, *cell_keys]
            )
            .filter(within_radius)
            .withColumn("_reach", least("_reach", search_radius))
            .filter(within_radius)
            .select(
                *point_keys,
                "_reach",
                *[col(f"_child{d}").alias(name) for d, name in enumerate(cell_keys)],
            )
        )

    leaf_bits, n_donors = (levels[-1].bits, levels[-1].n_donors) if levels else (0, 0)
    leaf_coords = {
        name: shiftright(f"_grid{d}", _GRID_BITS - leaf_bits)
        for d, name in enumerate(cell_keys)
    }
    leaves_df = broadcast_if_small(indexed_df.withColumns(leaf_coords), n_donors)
    deltas = [f"_at{d} - `{axis}`" for d, axis in enumerate(axes)]
    candidates_df = frontier_df.join(leaves_df, [*keys, *cell_keys]).withColumn(
        "_closeness", _closeness(deltas, compare_squares)
    )
    order = ["_closeness", *[col("donor")[name] for name in tie_order]]
    neighbours_df = get_top_n_per_group(
        candidates_df.filter("_closeness <= _reach"), point_keys, order, count
    )
    distance = expr(f"sqrt({' + '.join(f'({delta}) * ({delta})' for delta in deltas)})")
    return neighbours_df.select(*point_keys, distance.alias("distance"), "donor")
