"""Raw tables as loaded: named Parquet datasets in one folder."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from rentscope.functions.periods import column_quarter, period_columns

# The raw datasets: the three wide sheet tables, the suburb list and the occupation rows.
SHEET_TABLES = ("sub_rents", "sub_new_bonds", "sub_all_bonds")
RAW_TABLES = SHEET_TABLES + ("suburb_points", "occupation_rows")


# Logical source names used by the models, and the raw datasets that hold them.
SOURCE_NAMES = {
    "rents": "sub_rents",
    "all_bonds": "sub_all_bonds",
    "new_bonds": "sub_new_bonds",
    "suburbs": "suburb_points",
    "occupations": "occupation_rows",
}


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw dataset ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_source(spark: SparkSession, data_dir: str, logical_name: str) -> DataFrame:
    """Read a raw table by its logical name (``rents``, ``suburbs``, ...)."""
    return read_raw(spark, data_dir, SOURCE_NAMES[logical_name])


@dataclass(frozen=True)
class HousingSources:
    """The four raw inputs of the housing star."""

    rents: DataFrame
    all_bonds: DataFrame
    new_bonds: DataFrame
    suburbs: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> HousingSources:
        return cls(
            rents=read_source(spark, data_dir, "rents"),
            all_bonds=read_source(spark, data_dir, "all_bonds"),
            new_bonds=read_source(spark, data_dir, "new_bonds"),
            suburbs=read_source(spark, data_dir, "suburbs"),
        )

    def only_quarters(self, wanted: Callable[[str], bool]) -> HousingSources:
        """The same inputs with the period columns of the ``wanted`` quarters alone, so that scans skip the rest.

        When no quarter is wanted the last column stays, as a sheet needs one."""
        def prune(sheet: DataFrame) -> DataFrame:
            periods = period_columns(sheet.columns)
            kept = [c for c in periods if (quarter := column_quarter(c)) and wanted(quarter)] or periods[-1:]
            return sheet.select(*(c for c in sheet.columns if c not in periods or c in kept))

        return replace(self, rents=prune(self.rents), all_bonds=prune(self.all_bonds), new_bonds=prune(self.new_bonds))
