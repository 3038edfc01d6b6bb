"""Reconcile a site's imported history against the lake, checking row values and duplicates.

Row counts and control totals can miss a changed value, or a missing row offset by a duplicate. Run
this before retiring a site's source files, and after loads, reruns or manual repairs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, to_date, when

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.functions.values import sum_or_zero
from frostbay.operators.reconcile import diff_rows
from frostbay.operators.reshape import union_all
from frostbay.plans.loading.drops import HOLDING_KEY, narrow_rows
from frostbay.sources.lake import Lake
from frostbay.sources.migration import Site, get_import_scope, map_site_tables
from frostbay.sources.provenance import ProvenanceTable, is_imported
from frostbay.sources.schemas import TIME_COLUMN
from frostbay.sources.tables import store
from frostbay.workspace import materialize

FINDINGS = SUPERSEDED, LOST, EXTRA = "superseded", "lost", "extra"


def audit_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    plant: str | None = None,
    fruit: str | None = None,
    folders: Mapping[str, str] | None = None,
    called: Mapping[str, str] | None = None,
) -> DataFrame:
    """Reconcile a site's source partitions with the lake, by raw table, room and month.

    Pass the options used to import the site into the lake at `out_dir`. Each source row is *held*
    (in a partition or among the displaced rows), *superseded* by a newer row with the same key, or
    *lost*. *Extra* rows are attributed to the site's import but are absent from its files, or occur
    fewer times there, so a changed row counts as one lost and one extra. A month with neither is
    `intact`. No partitions are modified, and the mismatched rows are written under `audit/`.
    Re-import the site to repair the lake.
    """
    if not out_dir:
        raise ValueError("an audit needs the lake that the site was imported into")
    site = Site(data_dir, plant, fruit, folders or {})
    audit_fn = partial(_audit_table, Lake(spark, out_dir))
    return union_all(map_site_tables(spark, [site], called, audit_fn)).selectExpr(
        *HOLDING_KEY,
        "source_rows",
        "source_rows - superseded_rows - lost_rows AS held_rows",
        *[f"{finding}_rows" for finding in FINDINGS],
        "lost_rows + extra_rows = 0 AS intact",
    )


def _audit_table(
    lake: Lake, name: str, source: DataFrame, sites: Sequence[Site]
) -> DataFrame:
    table = lake.traced(name, Lake.monthly_drops)
    import_scope, in_scope = get_import_scope(source, sites)
    stored = union_all([table.drops.scan(), table.still_displaced()])
    imported = stored.where(is_imported()).join(import_scope, in_scope, "left_semi")
    room_day_key = [
        *[key for key in ROOM_KEY_COLUMNS if key in source.columns],
        to_date(TIME_COLUMN[name]),
    ]
    differences = materialize(diff_rows(source, imported, room_day_key))
    findings = store(
        _classify_differences(differences, table), f"{lake.root}/audit/{name}"
    )

    count_aggs = [count_if(isnull("finding")).alias("source_rows")] + [
        sum_or_zero(when(col("finding") == finding, col("copies"))).alias(
            f"{finding}_rows"
        )
        for finding in FINDINGS
    ]
    rows = narrow_rows({name: union_all([source, findings])}, "finding", "copies")
    return materialize(rows.groupBy(*HOLDING_KEY).agg(*count_aggs))


def _classify_differences(differences: DataFrame, table: ProvenanceTable) -> DataFrame:
    """Label each mismatched row with its `finding` and the number of affected `copies`."""
    missing = differences.where("surplus < 0")
    rows_by_finding = {EXTRA: differences.where("surplus > 0"), LOST: missing}
    if table.key and not missing.isEmpty():
        newer_keys = table.drops.scan().where(~is_imported()).select(*table.key)
        rows_by_finding[SUPERSEDED] = missing.join(
            newer_keys, list(table.key), "left_semi"
        )
        rows_by_finding[LOST] = missing.join(newer_keys, list(table.key), "left_anti")
    findings = union_all(
        df.withColumn("finding", lit(finding))
        for finding, df in rows_by_finding.items()
    )
    return findings.withColumn("copies", F.abs("surplus")).drop("surplus")
