"""Clean the exports, writing dropped rows and lost values to quarantine tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators import quarantine
from holdfast.operators.frames import union_with_label
from holdfast.plans.concurrency import map_concurrently
from holdfast.plans.exports import Exports
from holdfast.plans.reporting import log
from holdfast.sources.schemas import ACTIVITY_EXPORT, CUSTOMER_EXPORT
from holdfast.sources.warehouse import Warehouse, store

# Maps each export to its output table prefix and quarantine spec.
EXPORTS = {
    CUSTOMER_EXPORT: ("customers", quarantine.CUSTOMER_SPEC),
    ACTIVITY_EXPORT: ("activity", quarantine.ACTIVITY_SPEC),
}


def clean_with_quarantine(exports: Exports, warehouse: Warehouse) -> DataFrame:
    """Write `<prefix>_kept`, `<prefix>_dropped` and `<prefix>_lost_values` for each export.

    Returns a per-key summary of dropped rows and lost values. Raises `RuntimeError` if the kept
    and dropped row counts, as read back from storage, do not add up to the raw row count.
    """
    raw_tables = exports.parsed_once().raw_tables()

    def clean_export(export: str) -> DataFrame:
        prefix, spec = EXPORTS[export]
        source_row_id = F.concat_ws("#", "_metadata.file_path", "_metadata.row_index")
        raw = raw_tables[export].withColumn(quarantine.ORIGIN, source_row_id)
        deduplicated = store(spec.choose(raw))
        tables = {
            "kept": spec.cleaned(deduplicated),
            "dropped": spec.dropped_rows(raw, deduplicated).drop(quarantine.ORIGIN),
            "lost_values": spec.lost_values(deduplicated),
        }
        cleaned, dropped, lost_values = map_concurrently(
            exports.spark,
            tables,
            lambda name: warehouse.write(f"{prefix}_{name}", tables[name]),
        ).values()
        raw_count = raw.count()
        kept_count = cleaned.count()
        dropped_count = dropped.count()
        message = f"{export}: of {raw_count} rows, {kept_count} are kept and {dropped_count} dropped"
        if kept_count + dropped_count != raw_count:
            raise RuntimeError(message)
        log.info(message)
        return spec.summary(dropped, lost_values)

    return union_with_label(
        map_concurrently(exports.spark, EXPORTS, clean_export), "table_name"
    )
