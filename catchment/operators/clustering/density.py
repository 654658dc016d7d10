"""Initialize centroids from the densest cells of a grid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    expr,
    floor,
    inline,
    lit,
    struct,
    when,
)

from catchment.operators.ordering import get_top_n
from catchment.plans.lineage import broadcast_if_small, materialize

# Number of densest cells to check in the first pass, per requested peak.
_CELLS_PER_PEAK = 100

_NEIGHBOUR_OFFSETS = [(di, dj) for di in (-1, 0, 1) for dj in (-1, 0, 1) if di or dj]


def find_density_peaks(
    points: DataFrame, k: int = 100, cell_size: float = 2.0
) -> DataFrame:
    """Return up to ``k`` initial centroids at density peaks as ``cid`` (0-based), ``x``, ``y`` and ``n``.

    Points are counted in square cells, which are ranked by count descending and then by index. A cell is
    a peak if it ranks above all eight of its neighbours, and its centroid is the mean of its points.
    """
    index_columns = [
        cell_index(axis, cell_size).alias(name)
        for axis, name in (("x", "i"), ("y", "j"))
    ]
    cells = materialize(
        points.groupBy(*index_columns).agg(
            avg("x").alias("x"), avg("y").alias("y"), count("*").alias("n")
        )
    )
    sort_keys = [desc("n"), "i", "j"]

    # The top peaks are usually among the densest cells. Fall back to checking all cells only if too few are found.
    max_candidates = _CELLS_PER_PEAK * k
    densest_cells = cells.rows.orderBy(*sort_keys).limit(max_candidates)
    peaks = materialize(
        get_top_n(
            _filter_local_maxima(densest_cells, max_candidates, cells.rows),
            sort_keys,
            k,
        )
    )
    if peaks.count < k and cells.count > max_candidates:
        peaks = materialize(
            get_top_n(
                _filter_local_maxima(cells.rows, cells.count, cells.rows), sort_keys, k
            )
        )
    cells.discard()
    return peaks.rows.selectExpr("bigint(position - 1) AS cid", "x", "y", "n")


def cell_index(axis: Column | str, cell_size: float) -> Column:
    """Return a coordinate's grid cell index as a double, because the built-in ``floor`` saturates at 64 bits."""
    scaled = (col(axis) if isinstance(axis, str) else axis) / cell_size
    return when(F.abs(scaled) < 2.0**53, floor(scaled).cast("double")).otherwise(scaled)


def _filter_local_maxima(
    candidates: DataFrame, max_candidates: int, cells: DataFrame
) -> DataFrame:
    offsets = [
        struct(lit(di).alias("di"), lit(dj).alias("dj"))
        for di, dj in _NEIGHBOUR_OFFSETS
    ]
    # For very large indices, adding 1 loses precision and can round to a cell that is not a neighbour.
    probes = candidates.select("i", "j", "n", inline(array(*offsets))).where(
        "i + di - i = di AND j + dj - j = dj"
    )
    neighbours = cells.selectExpr("i AS rival_i", "j AS rival_j", "n AS rival_n")
    non_maxima = neighbours.join(
        broadcast_if_small(probes, len(offsets) * max_candidates),
        expr("rival_i = i + di AND rival_j = j + dj"),
    ).where("rival_n > n OR (rival_n = n AND (di < 0 OR (di = 0 AND dj < 0)))")
    return candidates.join(non_maxima.select("i", "j"), ["i", "j"], "anti")
