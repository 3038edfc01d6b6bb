"""FIFO inventory allocation using cumulative sums instead of a queue.

Each batch occupies a span on an axis of the room's cumulative received mass, in arrival order.
Mass leaves in the same order, so each dispatch or end-of-day clear also occupies a span, and the
mass it takes from a batch is the overlap of their spans.

Spans are computed from running sums per room and day plus one summary row per day. Intersecting
the daily spans first pairs arrival days with removal days. Each pair is then matched in a single
sweep-line pass, so the work is linear and no task holds more than two days of a room's data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from frostbay.domain import (
    ARRIVAL,
    DISPATCH_EOD,
    DISPATCH,
    NEGLIGIBLE_KG,
    ROOM_KEY_COLUMNS,
)
from frostbay.operators import balance
from frostbay.operators.balance import to_decimal_sql, decimal_sum_sql
from frostbay.operators.reshape import with_sql_columns, explode_structs, union_all
from frostbay.operators.scans import BLOCK, partition_by_block_for_reuse
from frostbay.operators.windows import PRECEDING_FRAME, CUMULATIVE_FRAME, window_sql

# Movement type for stock still in the room when allocation ends. Not a ledger event.
QUEUED = "queued"

# Sentinel date for carried-over batches, so they sort before any real day.
_CARRYOVER_DATE = "DATE '0001-01-01'"

# Smallest positive decimal mass. Lighter arrivals are rounded up so they have a span to match.
_MIN_MASS_KG = 1e-18

RunOfDay = Callable[[str], Column]


def allocate_fifo(
    weighings: DataFrame, opening_states: DataFrame, day_to_run: RunOfDay | None = None
) -> DataFrame:
    """Allocate each room's distinct weighings in FIFO order and return one row per batch movement.

    `opening_states` has one row per room with `next_start`, `next_batch_id` and the carried-over
    `queue`. Weighings are included from `next_start` up to the midnight `period_end`, if present.

    `day_to_run` maps a day to the run that processes it; by default there is a single run. Stock
    remaining after a day's last weighing is cleared, except on a run's last day with weighings.

    Each movement has the room key; the `seq`, `event_ts` and `event_type` of its source event; the
    `mass_kg` moved; for removals, the batch's mass before (`held_kg`) and after (`left_kg`); and the
    batch's columns, `queue_order` and `booked_on` date. `bookkeeping` builds tables from these rows.
    """
    entries = _add_daily_offsets(_entries(weighings, opening_states))
    cell_assignments = _assign_cells(_days(entries, day_to_run))
    return _match_supply_to_demand(
        _build_spans(entries.join(cell_assignments, [*ROOM_KEY_COLUMNS, BLOCK]))
    )


def _entries(weighings: DataFrame, opening_states: DataFrame) -> DataFrame:
    """Union weighings, carried-over batches and one `_terms` row per room into a single log.

    The room's parameters (`_terms`) are unioned in to avoid a join keyed on the room alone.
    """
    weighing_entries = weighings.distinct().selectExpr("*", f"date(ts) AS {BLOCK}")
    end = "period_end" if "period_end" in opening_states.columns else "NULL"
    opening_entries = opening_states.selectExpr(
        *ROOM_KEY_COLUMNS,
        f"struct(next_start, date({end}) AS end_day, next_batch_id) AS terms",
        "posexplode(array_prepend(queue, NULL)) AS (seq, _carried)",
    ).selectExpr(
        *ROOM_KEY_COLUMNS,
        "seq",
        "_carried",
        "_carried.mass_kg_remaining AS delta_kg",
        "if(seq = 0, terms, NULL) AS _terms",
        f"if(seq = 0, date(terms.next_start), {_CARRYOVER_DATE}) AS {BLOCK}",
    )
    capped_demand = f"greatest(delta_kg, -double('{_stock_upper_bound([weighings, opening_entries])}'))"
    change = f"""CASE WHEN delta_kg > 0 THEN greatest(delta_kg, {_MIN_MASS_KG})
                      WHEN delta_kg < -{NEGLIGIBLE_KG} THEN {capped_demand} END"""
    return with_sql_columns(
        union_all([weighing_entries, opening_entries]),
        change_kg=f"coalesce({to_decimal_sql(change)}, 0)",
    )


def _stock_upper_bound(logs: Sequence[DataFrame]) -> float:
    """Return an upper bound on any room's stock, used to cap demand and avoid decimal overflow."""
    supplies = union_all(
        log.where("delta_kg > 0").select(*ROOM_KEY_COLUMNS, "delta_kg") for log in logs
    )
    room_totals = supplies.groupBy(*ROOM_KEY_COLUMNS).agg(
        F.sum("delta_kg").alias("received_kg")
    )
    return 2 * (room_totals.agg(F.max("received_kg")).first()[0] or 0) + 1


def _add_daily_offsets(entries: DataFrame) -> DataFrame:
    """Add running totals within each day, dropping entries before a mid-day `next_start`."""
    day_window = window_sql([*ROOM_KEY_COLUMNS, BLOCK], "ts", "seq")
    is_before_start = (
        f"ts < max(_terms.next_start) OVER ({day_window} {CUMULATIVE_FRAME})"
    )
    flagged = with_sql_columns(
        partition_by_block_for_reuse(entries, ROOM_KEY_COLUMNS, "ts"),
        _too_early=is_before_start,
    )
    return balance.with_net_change(
        flagged.where("_too_early IS NOT TRUE"),
        day_window,
        _received=decimal_sum_sql(
            "greatest(change_kg, 0)", f"{day_window} {CUMULATIVE_FRAME}"
        ),
        _arrivals=f"count_if(change_kg > 0 AND ts IS NOT NULL) OVER ({day_window} {CUMULATIVE_FRAME})",
        _ends_day=f"lead(seq) OVER ({day_window}) IS NULL",
    )


def _days(entries: DataFrame, day_to_run: RunOfDay | None) -> DataFrame:
    """Return one row per room and day to process, with its opening state and `_ending`, if any."""
    days = entries.groupBy(*ROOM_KEY_COLUMNS, BLOCK).agg(
        expr("count(ts) > 0 AS _weighed"),
        *[
            expr(f"max({name}) AS {name}")
            for name in ("_terms", "_received", "_arrivals")
        ],
        *balance.block_net_change_aggs(),
    )
    in_period = f"{BLOCK} >= date(_terms.next_start) AND ({BLOCK} >= _terms.end_day) IS NOT TRUE"
    eligible_days = with_sql_columns(
        days, _terms=f"max(_terms) OVER (PARTITION BY {', '.join(ROOM_KEY_COLUMNS)})"
    ).where(f"(_weighed AND {in_period}) OR {BLOCK} = {_CARRYOVER_DATE}")

    room_window = window_sql(ROOM_KEY_COLUMNS, BLOCK)
    prior_days_window = f"{room_window} {PRECEDING_FRAME}"
    with_offsets = with_sql_columns(
        eligible_days,
        _next_day=f"lead({BLOCK}) OVER ({room_window})",
        _origin=decimal_sum_sql("_received", prior_days_window),
        _first_id=f"_terms.next_batch_id + coalesce(sum(_arrivals) OVER ({prior_days_window}), 0)",
    )
    is_cleared = col("_weighed")
    if day_to_run is not None:
        is_cleared &= day_to_run(BLOCK) == day_to_run("_next_day")
    with_ending = with_offsets.withColumn(
        "_ending", when(isnull("_next_day"), QUEUED).when(is_cleared, DISPATCH_EOD)
    )
    with_clear_count = with_sql_columns(
        with_ending, _clears=f"count(_ending) OVER ({prior_days_window})"
    )
    return balance.with_opening_balance(
        with_clear_count, [*ROOM_KEY_COLUMNS, "_clears"]
    )


def _assign_cells(days: DataFrame) -> DataFrame:
    """Map each day and movement type (`_kind`) to its cells on the cumulative mass axis.

    A cell is the overlap between one day's arrivals and one day's removals.
    """
    day_context = f"struct({BLOCK}, _origin, _opening, _first_id, _ending) AS _owner"
    overnight_balance = f"if(_ending IS NULL, {balance.BALANCE}, 0)"
    spans = [
        _span_sql("true", "_origin", "_origin + _received"),
        _span_sql(
            "false", "_origin - _opening", f"_origin + _received - {overnight_balance}"
        ),
    ]
    day_spans = explode_structs(days, [*ROOM_KEY_COLUMNS, day_context], spans).where(
        "_start < _end"
    )
    cells = _intersect_spans(day_spans, ROOM_KEY_COLUMNS).where("_start < _overlap_end")

    ending = "_demand._owner._ending"
    assignments = [
        f"struct('{ARRIVAL}' AS _kind, _supply._owner.*)",
        f"struct('{DISPATCH}' AS _kind, _demand._owner.*)",
        f"if({ending} IS NULL, NULL, struct({ending} AS _kind, _demand._owner.*))",
    ]
    return explode_structs(
        cells,
        [*ROOM_KEY_COLUMNS, "_start AS _cell", "_overlap_end AS _cell_end"],
        assignments,
    )


def _build_spans(cell_entries: DataFrame) -> DataFrame:
    """Build the span of every arrival, dispatch and day end, with one row per overlapping cell."""

    def case_by_kind(arrival: str, dispatch: str, day_end: str) -> str:
        return f"decode(_kind, '{ARRIVAL}', {arrival}, '{DISPATCH}', {dispatch}, {day_end})"

    total_received = "_origin + _received"
    balance_before = balance.BALANCE
    balance_after = balance.BALANCE_AFTER_ROW
    span = _span_sql(
        f"_kind = '{ARRIVAL}'",
        start=f"{total_received} - {case_by_kind('change_kg', balance_before, balance_after)}",
        end=f"{total_received} - {case_by_kind('0', balance_after, '0')}",
    )
    batch = """coalesce(_carried, struct(
        _first_id + _arrivals - 1 AS batch_id, ts AS arrival_ts, delta_kg AS mass_kg_initial,
        delta_kg AS mass_kg_remaining, tunnel_exit_temp_c, quality_grade,
        NULL AS first_dispatch_ts))"""
    owner = f"""struct(seq, ts AS event_ts, _kind AS event_type, {BLOCK} AS booked_on,
        {case_by_kind(batch, "NULL", "NULL")} AS batch) AS _owner"""
    movement_entries = cell_entries.where(
        case_by_kind("change_kg > 0", "change_kg < 0", "_ends_day")
    )
    spans = explode_structs(
        movement_entries, [*ROOM_KEY_COLUMNS, "_cell", "_cell_end", owner], [span]
    )
    return spans.where("greatest(_start, _cell) < least(_end, _cell_end)")


def _match_supply_to_demand(spans: DataFrame) -> DataFrame:
    """Match spans per cell, emitting an arrival in a batch's first cell and a removal per overlap."""
    cell_keys = [*ROOM_KEY_COLUMNS, "_cell"]
    overlap_kg = "(_overlap_end - _start)"
    is_arrival = "_is_supply AND _start >= _cell AND _owner.event_ts IS NOT NULL"
    is_removal = f"{overlap_kg} > {to_decimal_sql(str(NEGLIGIBLE_KG))} OR {overlap_kg} = _supply._end - _supply._start"
    events = [
        f"if({is_arrival}, _owner, NULL)",
        f"if({is_removal}, _demand._owner, NULL)",
    ]
    overlaps = _intersect_spans(spans.repartition(*cell_keys), cell_keys)
    return explode_structs(
        overlaps, [*ROOM_KEY_COLUMNS, "_supply", "_start", "_overlap_end"], events
    ).selectExpr(
        *ROOM_KEY_COLUMNS,
        "seq",
        "event_ts",
        "event_type",
        f"if(event_type = '{ARRIVAL}', batch.mass_kg_initial, double({overlap_kg})) AS mass_kg",
        "double(_supply._end - _start) AS held_kg",
        "double(_supply._end - _overlap_end) AS left_kg",
        "_supply._owner.batch.* EXCEPT (mass_kg_remaining)",
        "_supply._start AS queue_order",
        "_supply._owner.booked_on",
    )


def _span_sql(is_supply: str, start: str, end: str) -> str:
    return f"struct({is_supply} AS _is_supply, {to_decimal_sql(start)} AS _start, {to_decimal_sql(end)} AS _end)"


def _intersect_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Intersect two sets of disjoint spans in one pass.

    Every overlap starts where one of its two spans does, so the latest `_supply` and `_demand` spans
    are forward-filled. They overlap from the row's `_start` to `_overlap_end`, if that is greater.
    """
    forward_fill = f"IGNORE NULLS OVER ({window_sql(keys, '_start', '_is_supply')} {CUMULATIVE_FRAME})"
    filled = with_sql_columns(
        spans,
        _supply=f"last(if(_is_supply, struct(_start, _end, _owner), NULL)) {forward_fill}",
        _demand=f"last(if(_is_supply, NULL, struct(_start, _end, _owner))) {forward_fill}",
    )
    has_both_spans = "_supply IS NOT NULL AND _demand IS NOT NULL"
    return with_sql_columns(
        filled,
        _overlap_end=f"if({has_both_spans}, least(_supply._end, _demand._end), NULL)",
    )
