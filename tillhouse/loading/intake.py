"""Ingest possibly malformed CSV files as raw records, for the load jobs that quarantine bad records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.arithmetic import coalesce_zero
from tillhouse.functions.dates import timestamp_or_now
from tillhouse.operators.frames import create_local_df
from tillhouse.operators.joins import lookup_join
from tillhouse.schema import CSV_RECORDS, SOURCE_TABLES
from tillhouse.session import materialize
from tillhouse.sources.csv_files import list_files, read_records
from tillhouse.sources.files import StorageDirectory
from tillhouse.sources.store import Append, Replace, Store

FILES = "received_files"
_LAST_RECORD_ID = "last_record_id"


def _list_new_files(store: Store, folders: Mapping[str, str]) -> list[str] | None:
    """Return the names of files not yet ingested, or None to read all files.

    Collecting the names is safe, since Spark keeps such a listing on the driver anyway.
    """
    if FILES not in store:
        return None
    return [
        name
        for (name,) in store.unseen(
            list_files(store.spark, folders.values()), FILES, ["file_name"]
        ).collect()
    ]


def receive_csv_files(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    received_at: str | None = None,
) -> DataFrame:
    """Append the records of new CSV files, valid or not, to ``csv_records``, and return cumulative counts per table.

    ``source`` has one subfolder per target table. Each file is ingested only once, so it must be complete when it
    appears. Run ``csv_delivery_append`` on the same ``output_dir`` to load the records. Source tables missing from
    that directory are created empty, so this also works for an initial load.
    """
    store = Store.for_job(spark, output_dir, "csv-intake")
    landing_dir = StorageDirectory(spark, source)
    folders = {
        table.name: f"{landing_dir.path}/{table.name}"
        for table in SOURCE_TABLES
        if landing_dir.exists(table.name)
    }
    if not folders:
        raise FileNotFoundError(
            f"{source} has no subfolder that is named after a source table"
        )
    received_ts = timestamp_or_now(received_at)
    last_id = store.marks.get(_LAST_RECORD_ID, 0)
    records = materialize(
        read_records(spark, folders, _list_new_files(store, folders))
    ).withColumn("received_at", received_ts)

    # Assign record ids by file name and position, which only needs a running total of the per-file counts.
    file_counts = records.groupBy("file_name", "target_table", "received_at").agg(
        count("*").alias("records")
    )
    id_offset = (
        last_id + F.sum("records").over(Window.orderBy("file_name")) - col("records")
    )
    files = materialize(file_counts.withColumn("ids_before", id_offset))
    with_offsets = lookup_join(
        records, files.select("file_name", "ids_before"), "file_name"
    )
    with_ids = with_offsets.withColumn(
        "record_id", col("ids_before") + col("record_no")
    )
    missing_tables = [table for table in SOURCE_TABLES if table.name not in store]
    store.publish(
        Append(CSV_RECORDS.name, with_ids.select(*CSV_RECORDS.columns)),
        Append(
            FILES,
            files.withColumn("record_count", col("records") - 1).drop(
                "records", "ids_before"
            ),
        ),
        *[
            Replace(table.name, create_local_df(spark, [], table.schema))
            for table in missing_tables
        ],
        **{
            _LAST_RECORD_ID: last_id
            + files.agg(coalesce_zero(F.sum("records"))).first()[0]
        },
    )
    totals = (
        store.read(FILES)
        .groupBy("target_table")
        .agg(F.sum("record_count").alias("record_count"))
    )
    return totals.filter(col("record_count") > 0)
