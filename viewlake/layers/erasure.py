"""Erase visitor data, including names and emails, so that later refreshes can't restore it."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    expr,
    inline,
    isnotnull,
    json_array_length,
    lit,
    posexplode_outer,
    when,
)

from viewlake.functions.json_text import (
    to_json_array,
    decode,
    is_record_array,
    split_json_array,
)
from viewlake.ingestion.job import LATE_RESPONSES
from viewlake.layers.silver import BATCH_ORDER, lineage_table, silver_table
from viewlake.operators.joins import null_safe_join_condition, union_all
from viewlake.reporting import building, log_problem_rows
from viewlake.schemas import FACT_AUDIENCE_INSIGHTS, VISITORS, TableSpec
from viewlake.session import run_in_parallel, materialize
from viewlake.sources.bronze import FILE_PART_KEY, Bronze, with_account_folder
from viewlake.sources.filesystem import exists, list_names
from viewlake.sources.inputs import FILE_TABLES, HISTORY_TABLES, INPUT_SCHEMAS
from viewlake.sources.json_files import write_json_files
from viewlake.sources.responses import POLLED_PAGES
from viewlake.sources.tables import Table
from viewlake.sources.versions import empty_table

FILES = FILE_TABLES[VISITORS]
RECORDS = HISTORY_TABLES[VISITORS]
RECORD_HISTORY = TableSpec(
    f"{RECORDS}.parquet", INPUT_SCHEMAS[RECORDS], key=tuple(BATCH_ORDER)
)
ERASURE_REPORT = TableSpec(
    "erasure_report",
    "store string, file_path string, erased bigint",
    key=("store", "file_path"),
)


def find_opted_out_visitors(visitor_files: DataFrame) -> DataFrame:
    """Return each distinct `visitor_key` that has a record with `consent.tracking` set to false."""
    schema = "array<struct<visitor_key string, consent struct<tracking boolean>>>"
    records = inline(when(is_record_array("content"), decode("content", schema)))
    opt_outs = visitor_files.select(records).filter("NOT consent.tracking")
    return opt_outs.select("visitor_key").dropna().distinct()


def erase_visitors(
    spark: SparkSession,
    bronze: str | Sequence[str],
    silver: str,
    gold: str,
    keys: DataFrame,
) -> DataFrame:
    """Delete every record and row whose `visitor_key` is in `keys`. Include archives in `bronze`.

    Bronze is processed first: files in every storage format, the record history and stored
    responses. Remaining records keep their raw text and order, and files keep their paths. Tables
    are overwritten, which also drops their older versions. If interrupted, rerun with the same
    keys. Cursors retain their visitor key. Files left by crashed jobs or in the shared work
    directory are not erased and must be removed by a retention policy.

    Writes `erasure_report` alongside the silver tables and returns it. It holds the `erased` count
    per `store` and file. The count is null for files that aren't arrays of records; these are
    logged and left unchanged.
    """
    keys = materialize(keys.select("visitor_key").dropna().distinct(), "erased-keys")
    bronze_stores = [
        Bronze(spark, root)
        for root in ([bronze] if isinstance(bronze, str) else bronze)
    ]
    tables = [
        silver_table(spark, silver, VISITORS),
        Table(spark, gold, FACT_AUDIENCE_INSIGHTS),
    ]
    for location in [silver, gold, *(store.root for store in bronze_stores)]:
        if not exists(spark, location):
            raise FileNotFoundError(f"nothing to erase from at {location}")

    counts = [
        count for store in bronze_stores for count in _erase_from_bronze(store, keys)
    ]
    tables.append(lineage_table(spark, silver, VISITORS))
    counts += run_in_parallel(
        spark, *(partial(_erase_rows, table, keys) for table in tables)
    )[:-1]
    report = Table(spark, silver, ERASURE_REPORT)
    grouped_counts = union_all(
        [empty_table(spark, ERASURE_REPORT.schema), *counts]
    ).groupBy(*ERASURE_REPORT.key)
    report.replace(grouped_counts.agg(F.sum("erased").alias("erased")))
    log_problem_rows(
        report.read().filter("erased IS NULL"),
        "files that can't be cleaned",
        report.path,
    )
    return report.read()


def _erase_rows(table: Table, keys: DataFrame) -> DataFrame:
    """Delete rows matching `keys` from `table` and return a single row with the deleted count."""
    name = table.spec.name.removesuffix(".parquet")
    with building(name):
        rows = table.read(missing_ok=True)
        erased_count = rows.join(keys, "visitor_key", "left_semi").count()
        if erased_count:
            table.replace(rows.join(keys, "visitor_key", "left_anti"))
        table.recover()
    count_column = lit(erased_count).cast("bigint").alias("erased")
    return table.spark.range(1).select(lit(name).alias("store"), count_column)


def _erase_from_bronze(bronze: Bronze, keys: DataFrame) -> Iterator[DataFrame]:
    spark = bronze.spark

    def count_erased_records(matches: DataFrame) -> DataFrame:
        erased_count = array_size("places").cast("bigint").alias("erased")
        return matches.select(lit(FILES).alias("store"), "file_path", erased_count)

    def find_matching_records(landed: DataFrame) -> DataFrame:
        return _explode_record_keys(landed, ["load"], "content").join(
            keys, "visitor_key", "left_semi"
        )

    def replace_load(load: Table, pages: DataFrame) -> None:
        load.replace(
            pages.withColumn("records", json_array_length("content").cast("bigint"))
        )

    if (packed_table := bronze.file_table(VISITORS)).exists():
        packed_table.recover()
        yield count_erased_records(
            _erase_from_arrays(
                packed_table.read(),
                FILE_PART_KEY,
                "content",
                keys,
                packed_table.replace,
            )
        )
    if (loose_files := bronze.loose_files(VISITORS)) is not None:

        def rewrite_changed_files(files: DataFrame) -> None:
            write_json_files(
                materialize(files.filter("changed"), "cleaned-files"), bronze.root
            )

        yield count_erased_records(
            _erase_from_arrays(
                loose_files, ["file_path"], "content", keys, rewrite_changed_files
            )
        )
    for load in bronze.loads_with(VISITORS, find_matching_records):
        write_rows = partial(replace_load, load)
        matches = _erase_from_arrays(
            load.read(), load.spec.key, "content", keys, write_rows
        )
        yield count_erased_records(with_account_folder(matches))
    for table in _get_response_tables(bronze):
        table.recover()
        _erase_from_arrays(table.read(), table.spec.key, "body", keys, table.replace)
    if (history_table := Table(spark, bronze.root, RECORD_HISTORY)).exists():
        yield _erase_rows(history_table, keys)


def _get_response_tables(bronze: Bronze) -> list[Table]:
    """Return the visitor page tables from live runs and all stored versions of `late_responses`."""
    spark = bronze.spark
    late_table = bronze.state_table(LATE_RESPONSES)
    run_paths = (
        f"{bronze.responses}/{run}" for run in list_names(spark, bronze.responses)
    )
    versions = (
        name for name in list_names(spark, late_table.path) if name[0].isdigit()
    )
    tables = [Table(spark, run_path, POLLED_PAGES) for run_path in run_paths]
    tables += [
        Table(spark, late_table.path, replace(late_table.spec, name=name))
        for name in versions
    ]
    return [table for table in tables if table.exists()]


def _explode_record_keys(
    rows: DataFrame, row_key: Sequence[str], column: str
) -> DataFrame:
    """Explode a JSON array column into each record's index (`place`) and `visitor_key`.

    A row without records yields one row with nulls for both. `readable` flags valid record arrays.
    """
    records = when(
        is_record_array(column), decode(column, "array<struct<visitor_key string>>")
    )
    return rows.withColumn("keys", records["visitor_key"]).select(
        *row_key,
        isnotnull("keys").alias("readable"),
        posexplode_outer("keys").alias("place", "visitor_key"),
    )


def _erase_from_arrays(
    rows: DataFrame,
    row_key: Sequence[str],
    column: str,
    keys: DataFrame,
    write_rows: Callable[[DataFrame], None],
) -> DataFrame:
    """Remove records matching `keys` from a JSON array column.

    If any row is affected, calls `write_rows` with all rows and a `changed` flag. Returns the
    indices removed from each row as `places`, which is null if the row has no array of records.
    """
    matches = materialize(
        _explode_record_keys(rows, row_key, column)
        .join(keys.withColumn("listed", lit(True)), "visitor_key", "left")
        .groupBy(*row_key, "readable")
        .agg(
            expr("if(readable, collect_list(if(listed, place, NULL)), NULL) AS places")
        ),
        "erased-places",
    )
    affected = matches.filter("size(places) > 0").alias("affected")
    if not affected.isEmpty():
        retained_records = F.filter(
            split_json_array(column), lambda _, pos: ~array_contains("places", pos)
        )
        write_rows(
            rows.alias("rows")
            .join(
                affected, null_safe_join_condition("rows", "affected", row_key), "left"
            )
            .select("rows.*", "places", isnotnull("places").alias("changed"))
            .withColumn(
                column,
                when(col("changed"), to_json_array(retained_records)).otherwise(
                    col(column)
                ),
            )
        )
    return matches
