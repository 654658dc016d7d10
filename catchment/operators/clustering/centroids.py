"""The centroid model, with DataFrame conversion, text export and versioned persistence."""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from catchment import folders
from catchment.functions.formatting import format_delimited
from catchment.operators.clustering import kernels
from catchment.operators.clustering.blocks import XY_COLUMNS
from catchment.sources.sinks import write_lines

# Every task holds all centroids in memory, so this limit is enforced when they are collected.
MAX_CENTROIDS = 1_000_000


@dataclass(frozen=True, eq=False)
class Centroids:
    """Centroid ``ids`` in ascending order and a ``positions`` matrix with one row per centroid."""

    ids: np.ndarray
    positions: np.ndarray

    @classmethod
    def collect(
        cls, centroids: DataFrame, columns: Sequence[str] = XY_COLUMNS
    ) -> "Centroids":
        """Collect a small DataFrame of ``cid`` and coordinates, dropping rows with null or non-finite values."""
        table = centroids.select("cid", *columns).limit(MAX_CENTROIDS + 1).toArrow()
        if table.num_rows > MAX_CENTROIDS:
            raise ValueError(f"more than {MAX_CENTROIDS} centroids")
        table = table.drop_null().sort_by("cid")
        if not table.num_rows:
            return cls(np.empty(0, np.int64), np.empty((0, len(columns))))
        ids, *coordinates = (column.combine_chunks() for column in table.columns)
        collected = cls(ids.to_numpy().astype(np.int64), kernels.as_matrix(coordinates))
        return collected.where(np.isfinite(collected.positions).all(axis=1))

    @classmethod
    def numbered(cls, positions: np.ndarray) -> "Centroids":
        """Deduplicate ``positions`` and assign ids from 0 in ascending coordinate order."""
        unique_positions = np.unique(positions + 0.0, axis=0)
        return cls(np.arange(len(unique_positions)), unique_positions)

    def __len__(self) -> int:
        return len(self.ids)

    def where(self, mask: np.ndarray) -> "Centroids":
        """Return the centroids selected by a boolean mask."""
        return Centroids(self.ids[mask], self.positions[mask])

    def without_copies(self) -> "Centroids":
        """Deduplicate centroids by position, keeping the highest id."""
        max_id_by_position = {
            tuple(position): cid
            for cid, position in zip(self.ids, self.positions.tolist())
        }
        return self.where(np.isin(self.ids, list(max_id_by_position.values())))

    def descending_places(self) -> np.ndarray:
        """Return each centroid's 1-based rank in descending lexicographic order of coordinates."""
        return np.argsort(np.lexsort(-self.positions.T[::-1])) + 1

    def to_frame(
        self,
        spark: SparkSession,
        columns: Sequence[str] | str = XY_COLUMNS,
        **extra: Any,
    ) -> DataFrame:
        """Return ``cid``, the coordinates and ``extra`` as a DataFrame. A string ``columns`` gives one array column."""
        if isinstance(columns, str):
            coordinates = {
                columns: kernels.to_list_array(
                    pa.array(self.positions.ravel()), len(self)
                )
            }
        else:
            coordinates = dict(
                zip(columns, self.positions.reshape(len(self), len(columns)).T)
            )
        return spark.createDataFrame(
            pa.table({"cid": self.ids, **coordinates, **extra})
        )

    def write(self, spark: SparkSession, path: str, *, replace: bool = False) -> None:
        """Write a single file of ``x,y`` lines in id order, which the k-means jobs accept as initial centroids."""
        write_lines(
            self.to_frame(spark).coalesce(1),
            path,
            format_delimited(*XY_COLUMNS),
            replace=replace,
        )


@dataclass(frozen=True, eq=False)
class SavedModel:
    """A model version stored in a :class:`ModelHistory`."""

    number: int
    centroids: Centroids
    counts: np.ndarray
    notes: dict[str, Any]


class ModelHistory:
    """Versioned JSON files of centroids and their point counts. Each file is written atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def save(self, model: SavedModel) -> None:
        """Save a model. Its version number must not already be in use."""
        payload = {
            "ids": model.centroids.ids.tolist(),
            "coordinates": model.centroids.positions.T.tolist(),
            "counts": model.counts.tolist(),
            "notes": model.notes,
        }
        folders.write_note(self._spark, self._path(model.number), json.dumps(payload))

    def latest(self) -> SavedModel | None:
        """Load the model with the highest version number, or return ``None`` if the history is empty."""
        matches = (
            re.fullmatch(r"model-(\d+)\.json", name)
            for name in folders.list_child_names(self._spark, self._folder)
        )
        version = max((int(match[1]) for match in matches if match), default=None)
        if version is None:
            return None
        payload = json.loads(folders.read_text_file(self._spark, self._path(version)))
        centroids = Centroids(
            np.array(payload["ids"], np.int64),
            np.array(payload["coordinates"], np.float64).T,
        )
        return SavedModel(
            version, centroids, np.array(payload["counts"], np.int64), payload["notes"]
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/model-{version:05d}.json"
