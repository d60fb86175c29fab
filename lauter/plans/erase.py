"""Hard-delete listings from stored tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit, struct

from lauter import files
from lauter.operators.skew import Lookup
from lauter.schema import Schema
from lauter.storage.partitioned import PartitionedTable

log = logging.getLogger(__name__)


def delete_by_key(
    table: PartitionedTable, schema: Schema, ids: DataFrame, key: str = "id"
) -> None:
    """Delete all rows whose ``key`` is in ``ids``; null keys never match. ``schema`` must include all columns.

    Only affected partitions are rewritten, through a journal containing only the retained rows. Orphaned files
    from earlier interrupted writes are out of scope: they are listed in a warning but not deleted.
    """
    table.recover()
    snapshot = table.snapshot(schema)
    columns = snapshot.rows().columns
    with files.scratch_folder(table.spark) as scratch_dir:
        delete_lookup = Lookup.of(
            ids.select(key, lit(True).alias("_erased")).distinct(), [key], scratch_dir
        )
        if partitions := table.folders_in(
            delete_lookup.join(
                snapshot.rows().select(key, *table.keys).distinct(), spread_by=key
            )
        ):
            flagged_df = delete_lookup.join(
                snapshot.rows(partitions), spread_by=struct(*columns), how="left"
            )
            table.rewrite(
                flagged_df.where(isnull("_erased")).select(columns), partitions
            )
    if orphaned_paths := table.leftovers():
        log.warning(
            "stopped writes left files that may still hold erased rows: %s",
            ", ".join(orphaned_paths),
        )
