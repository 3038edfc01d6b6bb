"""The data lake where loads write raw partitions, saved states and rejected input.

Its tables follow the input naming convention, so any job can use a lake as its data folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from frostbay.sources.files import Location, empty_parquet
from frostbay.sources.inputs import read_raw, table_path
from frostbay.sources.provenance import WRITER_COLUMN, ProvenanceTable
from frostbay.sources.schemas import (
    RAW_TABLES,
    ROW_KEYS,
    SCHEMAS,
    STATES,
    TIME_COLUMN,
    WEATHER,
)
from frostbay.sources.tables import Layout, Table
from frostbay.workspace import run_concurrently

# Encode a fruit name as a unique, non-empty folder name that needs no escaping on any file system.
_FRUIT_PARTITION_EXPR = (
    "if(fruit_type = '', '~', translate(url_encode(fruit_type), '%*', '~!'))"
)


@dataclass(frozen=True)
class Lake:
    """The tables under one root folder. Every partition stores all columns of its raw table."""

    spark: SparkSession
    root: str

    def monthly_drops(self, name: str, time_col: str | None = None) -> Table:
        """Return a raw table partitioned by `fruit` (except weather) and `month=YYYY-MM-01`."""
        time_col = time_col or TIME_COLUMN[name]
        fruit_partition = {} if name == WEATHER else {"fruit": _FRUIT_PARTITION_EXPR}
        partition_exprs = {
            **fruit_partition,
            "month": f"trunc(to_date({time_col}), 'month')",
        }
        return self._table(name, Layout(partition_exprs, ("plant_id", time_col)))

    def daily_drops(self, name: str, time_col: str | None = None) -> Table:
        """Return a raw table partitioned by `date=YYYY-MM-DD`."""
        time_col = time_col or TIME_COLUMN[name]
        return self._table(
            name, Layout({"date": f"to_date({time_col})"}, ("plant_id", time_col))
        )

    def traced(
        self,
        name: str,
        table_factory: Callable[..., Table],
        time_col: str | None = None,
    ) -> ProvenanceTable:
        """Pair a raw table built by `monthly_drops` or `daily_drops` with its displaced rows."""
        displaced = table_factory(Lake(self.spark, f"{self.root}/displaced"), name)
        return ProvenanceTable(
            table_factory(self, name, time_col), displaced, ROW_KEYS[name]
        )

    def fill_from(self, data_dir: str, names: Sequence[str] = RAW_TABLES) -> None:
        """Backfill each missing raw table from `data_dir` into monthly partitions."""

        def backfill_table(name: str) -> None:
            if not (table := self.monthly_drops(name)).exists():
                table.copy(read_raw(self.spark, data_dir, name))

        run_concurrently(self.spark, *[partial(backfill_table, name) for name in names])

    def late_input(self, name: str) -> Table:
        """Return the table of an input's late-arriving rows that a rerun has ingested."""
        return Table(
            self.spark, table_path(f"{self.root}/late_input", name), SCHEMAS[name]
        )

    @property
    def states(self) -> Table:
        """The append-only table of carry-over states, with the `run_state` input schema."""
        return self._table(STATES, Layout())

    def saves(self) -> DataFrame:
        """Read all states saved by loads, after recovering any interrupted save."""
        self.states.recover()
        return self.states.read()

    def quarantine(self, name: str, rejected_df: DataFrame, key: str) -> None:
        """Upsert rejected rows of input `name` by `key` into a quarantine table for inspection."""
        path = f"{self.root}/quarantine/{name}"
        Table(self.spark, path, rejected_df.schema).upsert(rejected_df, [key])

    def register(self, name: str, prefix: str = "", database: str | None = None) -> str:
        """Create or replace a view over a raw table's folder and return the view name.

        The view is temporary unless a `database` is given. Spark lists the folder on every use,
        so new partitions appear without a refresh. The schema comes from Parquet's
        `_common_metadata` file instead of being inferred from an arbitrary data file.
        """
        if name not in RAW_TABLES:
            raise ValueError(f"{name} is not one of {', '.join(RAW_TABLES)}")
        folder = Location.of(self.spark, table_path(self.root, name))
        if not (folder / "_common_metadata").exists():
            (folder / "_common_metadata").create(empty_parquet(SCHEMAS[name]))
        view = ".".join(
            _quote_identifier(part) for part in (database, prefix + name) if part
        )
        self.spark.sql(
            f"CREATE OR REPLACE {'VIEW' if database else 'TEMPORARY VIEW'} {view} AS "
            f"SELECT {', '.join(SCHEMAS[name].names)} FROM parquet.{_quote_identifier(folder.uri)}"
        )
        return view

    def _table(self, name: str, layout: Layout) -> Table:
        return Table(
            self.spark,
            table_path(self.root, name),
            SCHEMAS[name],
            layout,
            [WRITER_COLUMN],
        )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
