"""Command registry and dispatch. Each command takes its parameters as a single JSON object.

The ``lake`` key holds the lake's root path, or an object with ``root`` and ``disposable``. All
other keys are passed to the command as keyword arguments. See :mod:`lakeferry.plans.configured`
for how to configure tables, sources and topics.
"""

import inspect
import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from lakeferry.commands import checks, explore, ingest, marts, upkeep
from lakeferry.lake.layout import Lake

COMMANDS: dict[str, Callable[..., object]] = {
    "bootstrap": ingest.bootstrap_table,
    "full-sync": ingest.copy_from_source,
    "register-schema": ingest.register_schema,
    "store-positions": ingest.store_topic_positions,
    "trial-page": ingest.show_trial_page,
    "page-bounds": ingest.plan_pages,
    "extract": ingest.extract,
    "apply": ingest.apply,
    "archive": ingest.archive,
    "onboard": ingest.onboard_table,
    "onboard-tables": ingest.onboard_many,
    "bootstrap-tables": ingest.bootstrap_tables,
    "sync-tables": ingest.sync_tables,
    "release": upkeep.release,
    "compact": upkeep.compact,
    "dedupe": upkeep.dedupe,
    "purge": upkeep.purge,
    "repair": upkeep.repair,
    "restore": upkeep.restore,
    "retired-folders": upkeep.retired_folders,
    "verify": checks.verify,
    "reconcile": checks.reconcile_keys,
    "reconcile-counts": checks.reconcile_counts,
    "offset-gaps": checks.offset_gaps,
    "field-violations": checks.field_violations,
    "unknown-fields": checks.unknown_fields,
    "profile": checks.profile,
    "check-roles": checks.check_roles,
    "split-points": checks.split_points,
    "history": explore.history,
    "changes": explore.changes,
    "lookup": explore.lookup,
    "preview": explore.preview,
    "sample": explore.sample,
    "export": explore.export,
    "order-mart": marts.build_order_mart,
    "refund-mart": marts.build_refund_mart,
}


def run(spark: SparkSession, command: str, parameters: str) -> object:
    """Validate ``parameters`` and run a command from ``COMMANDS``.

    Raises ``ValueError`` before the command starts if any parameter is missing or unknown.
    """
    job = COMMANDS[command]
    kwargs = json.loads(parameters)
    try:
        inspect.signature(job).bind(**kwargs)
    except TypeError as error:
        raise ValueError(f"{command}: {error}") from None
    lake_config = (
        kwargs["lake"] if isinstance(kwargs["lake"], dict) else {"root": kwargs["lake"]}
    )
    return job(**{**kwargs, "lake": Lake(spark, **lake_config)})
