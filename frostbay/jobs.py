"""Registry of all jobs by name, used by the CLI."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from frostbay import streaming
from frostbay.plans import (
    energy,
    inventory,
    learning,
    loading,
    physics,
    quality,
    signals,
    warehouse,
    weather,
)
from frostbay.plans.loading.audit import audit_history
from frostbay.plans.loading.rerun import rerun_loaded_months
from frostbay.plans.loading.rollback import roll_back_loads, trace_writers
from frostbay.plans.warehouse.catch_up import catch_up_warehouse
from frostbay.sources.retention import apply_retention
from frostbay.streaming.staging import compact_staging

JOB_MODULES = (
    loading,
    warehouse,
    weather,
    signals,
    inventory,
    physics,
    energy,
    quality,
    learning,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}

# These jobs maintain other jobs' output, so they do not apply to a directory of raw inputs.
MAINTENANCE_JOBS = (
    apply_retention,
    audit_history,
    catch_up_warehouse,
    compact_staging,
    rerun_loaded_months,
    roll_back_loads,
    trace_writers,
)

COMMANDS = JOBS | {job.__name__: job for job in MAINTENANCE_JOBS}
