"""Read a claims dataset as raw DataFrames."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimtally.sources.files import glob
from claimtally.sources.schema import EXPORT_TABLES


class ClaimsTables:
    """The raw tables of one dataset. Tables are opened lazily, so only those a job reads need to exist."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def export(self) -> dict[str, DataFrame]:
        """Return the five export tables, keyed by name."""
        return {name: self[name] for name in EXPORT_TABLES}

    @property
    def patients(self) -> DataFrame:
        return self["patients"]

    @property
    def payers(self) -> DataFrame:
        return self["payers"]

    @property
    def encounters(self) -> DataFrame:
        return self["encounters"]

    @property
    def conditions(self) -> DataFrame:
        return self["conditions"]

    @property
    def transactions(self) -> DataFrame:
        return self["claims_transactions"]

    @property
    def payer_transitions(self) -> DataFrame:
        return self["payer_transitions"]

    @property
    def encounter_changes(self) -> DataFrame:
        return self["encounter_changes"]

    @property
    def export_files(self) -> DataFrame:
        return self["export_files"]


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a Parquet file or a directory of Parquet files."""
    return posixpath.join(data_dir, f"{name}.parquet")


def find_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return :func:`table_path`, raising ``FileNotFoundError`` if the table does not exist."""
    path = table_path(data_dir, name)
    if not glob(spark, path):
        raise FileNotFoundError(f"{path} is missing")
    return path


def open_tables(spark: SparkSession, data_dir: str) -> ClaimsTables:
    """Lazily open the Parquet tables in ``data_dir``."""
    return ClaimsTables(
        lambda name: spark.read.parquet(find_table(spark, data_dir, name))
    )
