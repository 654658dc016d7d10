"""A distributed set of points that tasks see as NumPy blocks."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from catchment.functions.numbers import is_finite
from catchment.operators.clustering import kernels
from catchment.plans.lineage import cached

XY_COLUMNS = ("x", "y")

BlockFunction = Callable[[np.ndarray], np.ndarray]


def filter_finite_points(points: DataFrame) -> DataFrame:
    """The rows whose ``x`` and ``y`` are both finite. Fits and reports expect only those."""
    return points.where(is_finite(*XY_COLUMNS))


@dataclass(frozen=True)
class PointBlocks:
    """Finite points, handed to block functions as matrices with one row per point.

    Moving rows from the JVM to Python costs several times more than assigning them to 100 centroids. A
    job of several passes therefore uses :meth:`cached`, which pays that once and keeps whole blocks.
    """

    rows: DataFrame
    packed: bool = False

    @classmethod
    def of(
        cls, points: DataFrame, columns: Sequence[str] = XY_COLUMNS
    ) -> "PointBlocks":
        """The points whose coordinates are ``columns``, each a number or a list of fixed length."""
        return cls(points.select(*columns))

    def transform(self, change: BlockFunction) -> "PointBlocks":
        """The points that ``change`` makes of each block."""
        packed = self.packed

        def run(batches):
            changed = map(change, kernels.unpack_blocks(batches, packed))
            return (kernels.pack_block(block) for block in changed if len(block))

        return PointBlocks(
            self.rows.mapInArrow(run, "width bigint, cells binary"), packed=True
        )

    @contextmanager
    def cached(self, arrange: BlockFunction = np.asarray) -> Iterator["PointBlocks"]:
        """The same points, packed as ``arrange`` orders each block, and cached during the ``with`` block."""
        with cached(self.transform(arrange).rows) as rows:
            yield PointBlocks(rows, packed=True)

    def total(self, measure: BlockFunction, shape: tuple[int, ...]) -> np.ndarray:
        """The sum over all blocks of ``measure``, which returns an array of the small, fixed ``shape``.

        Each task adds up its own blocks. The tasks' results meet in a shuffle, cell by cell.
        """
        packed = self.packed

        def run(batches):
            cells = sum(
                map(measure, kernels.unpack_blocks(batches, packed)), np.zeros(shape)
            ).ravel()
            used = np.flatnonzero(cells)
            yield pa.record_batch({"cell": used, "value": cells[used]})

        result = np.zeros(shape)
        if result.size:
            sums = (
                self.rows.mapInArrow(run, "cell bigint, value double")
                .groupBy("cell")
                .sum("value")
                .toArrow()
            )
            result.flat[sums[0].to_numpy()] = sums[1].to_numpy()
        return result

    def best(self, score: BlockFunction, n: int) -> np.ndarray:
        """The ``n`` distinct pairs of highest ``score`` and position, as positions; ties by ascending coordinates."""
        return self._least(lambda block, _: -score(block), n)[:, 1:]

    def sample(
        self, importance: BlockFunction, n: int, seed: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """At most ``n`` points, drawn by their positive ``importance``, and the number that each stands for.

        Each point's priority is its importance over a uniform variate, and the highest priorities are kept
        (Duffield, Lund and Thorup, 2007). The next priority gives weights under which all sums are unbiased.
        """
        drawn = self._least(
            lambda block, random: random.random(len(block)) / importance(block),
            n + 1,
            seed,
        )
        points = drawn[:n, 1:]
        if len(drawn) <= n:
            return points, np.ones(len(points))
        return points, 1 / np.minimum(importance(points) * drawn[n, 0], 1)

    def _least(
        self,
        key: Callable[[np.ndarray, np.random.Generator], np.ndarray],
        n: int,
        seed: int = 0,
    ) -> np.ndarray:
        """The first ``n`` distinct rows of ``key`` and position. Each task passes on only its own first ``n``."""
        packed = self.packed

        def run(batches):
            kept = []
            random = np.random.default_rng([seed, TaskContext.get().partitionId()])
            for block in kernels.unpack_blocks(batches, packed):
                keyed = np.column_stack([key(block, random), block])
                kept = [kernels.smallest_distinct_rows(np.vstack([*kept, keyed]), n)]
            for rows in kept:
                yield pa.record_batch(
                    {"row": kernels.to_list_array(pa.array(rows.ravel()), len(rows))}
                )

        return _lists_to_matrix(
            self.rows.mapInArrow(run, "row array<double>")
            .distinct()
            .orderBy("row")
            .limit(n)
        )


def _lists_to_matrix(lists: DataFrame) -> np.ndarray:
    column = lists.toArrow()[0].combine_chunks()
    return kernels.as_matrix([column]) if len(column) else np.empty((0, 0))
