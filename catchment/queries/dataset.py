"""Load query inputs from a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from catchment.operators.averages import filter_valid_readings
from catchment.operators.clustering.blocks import filter_finite_points
from catchment.operators.clustering.centroids import Centroids
from catchment.operators.graph.edges import drop_incomplete_edges
from catchment.operators.graph.traversal import select_seeds
from catchment.plans.lineage import create_scratch_folder
from catchment.sources.layouts import ADJACENCY, DEPARTMENT, EMPLOYEE
from catchment.sources.sinks import restore_files, write_lines
from catchment.sources.tables import load_table


@dataclass(frozen=True)
class Dataset:
    """Accessors for the raw tables in a data directory and their valid rows."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Load a table without filtering."""
        return load_table(self.spark, self.folder, name)

    def points(self) -> DataFrame:
        """Return the points with finite coordinates."""
        return filter_finite_points(self.table("points"))

    def centroids(self) -> Centroids:
        """Collect the initial centroids."""
        return Centroids.collect(self.table("centroids"))

    def edges(self) -> DataFrame:
        """Return the edges with a non-null source and destination."""
        return drop_incomplete_edges(self.table("graph_edges"))

    def listed(self) -> DataFrame:
        """Return the ``graph_vertices`` table."""
        return self.table("graph_vertices")

    def seeds(self) -> DataFrame:
        """Return the seed vertices: the first ten listed in each split."""
        return select_seeds(self.listed())

    def readings(self) -> DataFrame:
        """Return the readings with a non-null key and a finite value."""
        return filter_valid_readings(self.table("readings"))

    def employees(self) -> DataFrame:
        """Parse the well-formed employee lines into typed columns."""
        return EMPLOYEE.accepted(self.table("employee_lines"))

    def departments(self) -> DataFrame:
        """Parse the well-formed department lines into typed columns."""
        return DEPARTMENT.accepted(self.table("department_lines"))

    def adjacency(self) -> DataFrame:
        """Parse the well-formed adjacency lines into typed columns."""
        return ADJACENCY.accepted(self.table("adjacency_lines"))

    def new_folder(self, label: str = "output") -> str:
        """Return a unique scratch path that does not exist yet."""
        return create_scratch_folder(self.spark, label).path

    def as_files(self, name: str) -> str:
        """Write a table of lines as text files, in arbitrary order, and return the output directory."""
        path = self.new_folder(name)
        write_lines(self.table(name), path, "line")
        return path

    def as_ordered_files(self, name: str) -> str:
        """Write a table of lines in order, with one subdirectory per source file, and return the output directory."""
        path = self.new_folder(name)
        restore_files(self.table(name), path)
        return path

    def as_centroid_file(self) -> str:
        """Write the small ``centroid_lines`` table to a single file in line order and return the output directory."""
        path = self.new_folder("centroid_lines")
        write_lines(
            self.table("centroid_lines").coalesce(1).sortWithinPartitions("line_no"),
            path,
            "line",
        )
        return path
