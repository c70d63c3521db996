"""Exact k-nearest-neighbour search in low dimensions, without a cross join.

Space is recursively bisected along every axis, as in a quadtree, until each cell holds only a few
candidates. Each query starts with a search radius (``reach``) guaranteed to contain k candidates
and descends the tree with one equi-join per level, pruning cells outside that radius. Dense regions
get deeper cells, so the work per query does not grow with the number of candidates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creasebook.operators.joins import join_lookup
from creasebook.operators.ranking import top_n_per_group
from creasebook.sources.scratch import materialize

# A cell id is a Morton code: a leading 1, then one bit per axis and level, within 63 bits.
_ROOT_CELL = 1
_CELL_BITS = 62

# Distances equal to eleven decimal places are treated as ties, ignoring floating-point noise.
_TIE_ROUNDING_SCALE = 1e11
_DISTANCE_TOLERANCE = 1e-9


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    dimensions: int,
    k: int,
    cell_size: int = 16,
) -> DataFrame:
    """Return ``seeker``, ``rank``, ``neighbour`` and Euclidean ``distance`` for each query's top ``k``.

    ``queries`` is uniquely keyed by ``seeker`` and ``candidates`` by ``neighbour``; both have a
    ``point`` of ``dimensions`` finite doubles. Ties are broken by ascending ``neighbour``. Both
    inputs are scanned more than once.
    """
    axes = range(dimensions)
    all_points = queries.select("point").union(candidates.select("point"))
    enclosing_cells = _enclosing_cells(all_points, axes)
    # Among candidates with identical coordinates, only the first k can ever be selected.
    eligible_candidates = top_n_per_group(candidates, ["point"], ["neighbour"], k)
    candidate_cells = eligible_candidates.select("neighbour", "point", enclosing_cells)
    cells = materialize(
        _build_cells(candidate_cells, axes, cell_size), "neighbour-cells"
    )

    query_leaves = _find_leaves_in_radius(
        queries.select("seeker", "point", enclosing_cells), cells, axes, k
    )
    leaves = cells.filter("is_leaf").select("cell")
    leaf_points = join_lookup(
        candidate_cells, leaves, ["cell"], "left_semi"
    ).withColumnRenamed("point", "spot")
    pairs_in_radius = (
        join_lookup(query_leaves, leaf_points, ["cell"], "inner")
        .withColumn(
            "distance",
            _euclidean_norm([F.col("point")[i] - F.col("spot")[i] for i in axes]),
        )
        .filter(F.col("distance") <= F.col("reach"))
        .select("seeker", "neighbour", "distance")
    )
    order = [F.rint(F.col("distance") * _TIE_ROUNDING_SCALE), "neighbour"]
    ranked = top_n_per_group(pairs_in_radius, ["seeker"], order, k)
    return ranked.select("seeker", "rank", "neighbour", "distance")


def _find_leaves_in_radius(
    query_cells: DataFrame, cells: DataFrame, axes: range, k: int
) -> DataFrame:
    """Return a row per query and leaf ``cell`` that may hold a neighbour, with the final ``reach``."""
    point = F.col("point")
    low = F.col("low")
    high = F.col("high")
    min_distance = _euclidean_norm(
        [F.greatest(low[i] - point[i], point[i] - high[i], F.lit(0.0)) for i in axes]
    )
    max_distance = (
        _euclidean_norm(
            [F.greatest(point[i] - low[i], high[i] - point[i]) for i in axes]
        )
        + _DISTANCE_TOLERANCE
    )

    # The initial radius covers the query's smallest enclosing cell with at least k candidates.
    initial_radius = F.min(
        F.when(F.col("size") >= k, max_distance).otherwise(float("inf"))
    )
    frontier = (
        join_lookup(query_cells.drop("level"), cells, ["cell"])
        .groupBy("seeker", "point")
        .agg(initial_radius.alias("reach"), F.min("cell").alias("cell"))
    )
    # The data is small but compute-heavy, so stop Spark from coalescing it into too few partitions.
    frontier = frontier.repartition(
        cells.sparkSession.sparkContext.defaultParallelism, "seeker"
    )
    # Treat each leaf as its own child so that it survives the join while other branches descend.
    child_columns = F.col("cell").alias("child"), "size", "low", "high"
    children = cells.select(F.col("parent").alias("cell"), *child_columns).union(
        cells.filter("is_leaf").select("cell", *child_columns)
    )
    query_window = Window.partitionBy("seeker")
    radius_bound = F.min(F.when(F.col("covered") >= k, F.col("farthest"))).over(
        query_window
    )
    for _ in range(cells.agg(F.max("level")).first()[0] or 0):
        frontier = (
            join_lookup(frontier, children, ["cell"], "inner")
            .withColumns({"nearest": min_distance, "farthest": max_distance})
            .filter(F.col("nearest") <= F.col("reach"))
            .withColumn("covered", F.sum("size").over(query_window.orderBy("farthest")))
            .withColumn("reach", F.least("reach", radius_bound))
            .filter(F.col("nearest") <= F.col("reach"))
            .select("seeker", "point", "reach", F.col("child").alias("cell"))
        )
    return frontier


def _euclidean_norm(components: list[Column]) -> Column:
    return F.sqrt(sum(x * x for x in components))


def _enclosing_cells(points: DataFrame, axes: range) -> Column:
    """Return a generator of ``level`` and ``cell`` for each cell containing ``point``, root first."""
    min_coord, max_coord = points.agg(
        F.min(F.array_min("point")), F.max(F.array_max("point"))
    ).first()
    max_depth = _max_tree_depth(axes)
    scale = (
        (2**max_depth - 1) / (max_coord - min_coord) if max_coord != min_coord else 0.0
    )
    grid_coords = [
        F.floor((F.col("point")[i] - (min_coord or 0.0)) * scale) for i in axes
    ]

    def append_child_cell(path: Column, bit_position: Column) -> Column:
        cell = F.element_at(path, -1)
        for coord in grid_coords:
            cell = cell * 2 + F.getbit(coord, bit_position)
        return F.array_append(path, cell)

    root = F.array(F.lit(_ROOT_CELL)).cast("array<long>")
    path = F.aggregate(
        F.sequence(F.lit(max_depth - 1), F.lit(0)), root, append_child_cell
    )
    return F.posexplode(path).alias("level", "cell")


def _build_cells(candidate_cells: DataFrame, axes: range, cell_size: int) -> DataFrame:
    """Build the tree's cells, each with a point count (``size``) and bounds (``low``, ``high``)."""
    point = F.col("point")
    occupied_cells = (
        candidate_cells.groupBy("level", "cell")
        .agg(
            F.count("*").alias("size"),
            F.array(*(F.min(point[i]) for i in axes)).alias("low"),
            F.array(*(F.max(point[i]) for i in axes)).alias("high"),
        )
        .withColumn("parent", F.shiftright("cell", len(axes)))
        .withColumn(
            "is_leaf",
            (F.col("size") <= cell_size) | (F.col("level") == _max_tree_depth(axes)),
        )
    )
    internal_cells = occupied_cells.filter(~F.col("is_leaf")).select(
        F.col("cell").alias("parent")
    )
    return join_lookup(occupied_cells, internal_cells, ["parent"], "left_semi").union(
        occupied_cells.filter(F.col("cell") == _ROOT_CELL)
    )


def _max_tree_depth(axes: range) -> int:
    return min(_CELL_BITS // len(axes), 30)
