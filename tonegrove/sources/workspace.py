"""Access to the tables in a job's input and output directories."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession

from tonegrove.runtime import (
    generate_unique_name,
    shared_folder,
    create_small_dataframe,
    run_concurrently,
)
from tonegrove.sources.schemas import KEYS, PARTITION_COLUMNS, SCHEMAS
from tonegrove.sources.tables import (
    Table,
    compute_digest,
    path_exists,
    get_path_version,
)

log = logging.getLogger(__name__)


class Workspace:
    """Named inputs under `data_dir` and named outputs under `out_dir`.

    An input resolves to the table `<name>` written by an upstream job, falling back to
    `<name>.parquet`. To chain jobs, use the same directory for inputs and outputs. Without
    `out_dir`, outputs go to a new directory under `spark.checkpoint.dir`. With `resumes`, a job
    reads its own outputs where they exist, so `data_dir` only supplies each table's first version.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        resumes: bool = False,
    ) -> None:
        self.spark, self.resumes = spark, resumes
        self.data_dir = str(data_dir).rstrip("/")
        self._given_out_dir = out_dir and str(out_dir).rstrip("/")
        self._own_name = generate_unique_name()

    @property
    def out_dir(self) -> str:
        """The output directory, resolved lazily so jobs without outputs need no shared storage."""
        return self._given_out_dir or f"{shared_folder(self.spark)}/{self._own_name}"

    @property
    def in_place(self) -> bool:
        """Whether outputs become the next versions of the inputs."""
        return self.resumes or self.data_dir == self._given_out_dir

    def stored_input(self, name: str) -> Table:
        """Open the input table written by an earlier job. It may not exist yet."""
        if self.resumes and (output_table := self.table(name)).exists():
            return output_table
        return self._open(self.data_dir, name)

    def imported(self, name: str) -> str:
        """Return the Parquet file or directory used as input until a job writes the table."""
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        input_table = self.stored_input(name)
        if input_table.exists():
            return input_table.read()
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.imported(name))

    def version(self, name: str) -> str | None:
        """Return a digest that changes whenever the input does, or None if it does not exist."""
        input_table = self.stored_input(name)
        path = self.imported(name)
        if input_table.exists():
            return compute_digest(input_table.tags())
        return (
            get_path_version(self.spark, path)
            if path_exists(self.spark, path)
            else None
        )

    def table(self, name: str) -> Table:
        """Open an output table. `<name>/<job>` is a per-job table with the schema of `<name>`."""
        return self._open(self.out_dir, name)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Replace an output table and return it read back from storage."""
        return self.table(name).replace(df)

    def save_all(self, **outputs: DataFrame) -> list[DataFrame]:
        """Replace several output tables concurrently and return them read back from storage."""
        write_tasks = [
            lambda output=output: self.save(*output) for output in outputs.items()
        ]
        return run_concurrently(self.spark, *write_tasks)

    def report(self, name: str, metrics_df: DataFrame) -> list[Row]:
        """Collect and log a few rows of summary metrics, save them as a table and return them."""
        rows = metrics_df.collect()
        for row in rows:
            log.info("%s: %s", name, row.asDict())
        self.save(name, create_small_dataframe(self.spark, rows, metrics_df.schema))
        return rows

    def continued(self, name: str) -> Table:
        """Open an output table, initializing it from the input of the same name if it is new."""
        table = self.table(name)
        if not table.exists():
            table.replace(self.read(name))
        return table

    def appendable(self, name: str) -> Table:
        """Open an output table for appends. In-place jobs initialize it from any imported input."""
        init_from_input = self.in_place and path_exists(self.spark, self.imported(name))
        return self.continued(name) if init_from_input else self.table(name)

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.out_dir}/checkpoints/{job_name}"

    def _open(self, base_dir: str, name: str) -> Table:
        base_name = name.partition("/")[0]
        schema = SCHEMAS.get(base_name)
        key = KEYS.get(base_name, ())
        return Table(
            self.spark,
            f"{base_dir}/{name}",
            schema,
            key,
            partition_by=PARTITION_COLUMNS.get(base_name),
        )
