"""Load jobs that turn logger frames and weight records into raw data drops and persisted state."""

from frostbay.plans.loading.daily import daily_chunk_backfill, daily_load_run
from frostbay.plans.loading.ledger import (
    fifo_closed_batches,
    fifo_ledger_events,
    run_state_restore,
    run_state_save,
)
from frostbay.plans.loading.monthly import (
    backfill_months,
    monthly_load_run,
    scheduled_month_close,
)
from frostbay.plans.loading.recovery import run_state_rebuild

__all__ = [
    "backfill_months",
    "daily_chunk_backfill",
    "daily_load_run",
    "fifo_closed_batches",
    "fifo_ledger_events",
    "monthly_load_run",
    "run_state_rebuild",
    "run_state_restore",
    "run_state_save",
    "scheduled_month_close",
]
