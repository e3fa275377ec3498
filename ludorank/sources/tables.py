"""Reading and writing stored tables, with a row-count audit of each write."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ludorank.session import join_path


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named Parquet table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class WriteAudit:
    """Rows handed to a write, rows read back, and the reread table."""

    written_rows: int
    reread_rows: int
    table: DataFrame

    @property
    def matches(self) -> bool:
        return self.written_rows == self.reread_rows


def write_parquet_audited(df: DataFrame, path: str, *, overwrite: bool = False,
                          partition_by: list[str] | None = None) -> WriteAudit:
    """Write ``df`` as Parquet and read it back, counting both sides.

    The written count is observed during the write itself, so the input plan
    runs once. The write fails if the path exists unless ``overwrite``.
    """
    obs = Observation("written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    written = int(obs.get["rows"])
    reread = df.sparkSession.read.parquet(path)
    return WriteAudit(written, reread.count(), reread)


def audit_frame(spark: SparkSession, written_rows: int, reread_rows: int) -> DataFrame:
    """The one-row audit table: written_rows, reread_rows, matches."""
    return spark.createDataFrame(
        [(written_rows, reread_rows, written_rows == reread_rows)],
        "written_rows bigint, reread_rows bigint, matches boolean")
