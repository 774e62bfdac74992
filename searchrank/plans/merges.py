"""Incremental merges of delivered log files into stored tables, without reprocessing history.

Rerun a job with the same ``output_dir`` whenever lines are added to ``log_lines``, in any order.
Merged line numbers are committed together with their rows, so each line is merged exactly once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchrank.cluster import materialize, spread
from searchrank.operators.cleaning import nan_to_null
from searchrank.operators.rates import (
    AVERAGE_RATES,
    COUNTS,
    aggregate_outcome_counts,
    add_rate_percentages,
)
from searchrank.operators.reshape import create_local_dataframe
from searchrank.operators.skew import skew_aware_join
from searchrank.schema import BIGINT, DOUBLE, STRING, build_schema
from searchrank.sources import log_text
from searchrank.sources.output import OutputStore
from searchrank.sources.tables import read_table
from searchrank.sources.versioned import KeyedTable

_LINE_NUMBERS_SCHEMA = build_schema(line_no=BIGINT)
_HOTEL_RATES_SCHEMA = build_schema(
    prop_id=BIGINT,
    **dict.fromkeys(COUNTS, BIGINT),
    **dict.fromkeys(AVERAGE_RATES, DOUBLE),
    merge_action=STRING,
)
_LOG_MERGE_KEYS = ("srch_id", "prop_id")
_KEYED_LOG_SCHEMA = StructType(
    [
        *log_text.DELIVERED,
        *build_schema(origin=STRING, sequence_no=BIGINT, version_count=BIGINT),
    ]
)


def merge_new_lines(
    input_dir: str,
    table: KeyedTable,
    prepare: Callable[[DataFrame, str], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert the unprocessed log lines into ``table`` and return its current contents.

    A new table is bootstrapped from ``search_log``. ``prepare`` maps rows from the named input
    table to the schema of ``table``, and ``combine`` reduces those rows to one per key.
    """
    spark = table.batches.spark
    if table.next_number() == 0:
        historical_df = prepare(
            read_table(spark, input_dir, "search_log"), "search_log"
        )
        table.upsert(
            0,
            combine(historical_df),
            merged_lines=create_local_dataframe(spark, [], _LINE_NUMBERS_SCHEMA),
        )

    lines_df = read_table(spark, input_dir, "log_lines")
    processed_df = table.batches.read_attached("merged_lines", _LINE_NUMBERS_SCHEMA)
    pending_df = materialize(
        lines_df.select("line_no").join(processed_df, "line_no", "left_anti")
    )
    if pending_df.isEmpty():
        return table.read()

    new_lines_df = skew_aware_join(
        lines_df, pending_df, ["line_no"], "left_semi", spread_by=["line_no"]
    )
    validated_df = log_text.judge_lines(
        spread(new_lines_df.select(lines_df.columns), lines_df)
    )
    updates_df = materialize(prepare(log_text.good_rows(validated_df), "log_lines"))
    affected_keys_df = updates_df.select(table.keys).distinct()
    existing_df = skew_aware_join(
        table.read(), affected_keys_df, table.keys, "left_semi", spread_by=table.keys
    )
    table.upsert(
        table.next_number(),
        combine(existing_df.unionByName(updates_df)),
        merged_lines=pending_df,
    )
    return table.read()


def _aggregate_hotel_counts(rows: DataFrame, origin: str) -> DataFrame:
    action = F.lit("inserted" if origin == "log_lines" else "unchanged")
    return add_rate_percentages(aggregate_outcome_counts(rows, ["prop_id"])).withColumn(
        "merge_action", action
    )


def _merge_hotel_counts(counts: DataFrame) -> DataFrame:
    action_sql = """CASE WHEN every(merge_action = 'unchanged') THEN 'unchanged'
        WHEN every(merge_action = 'inserted') THEN 'inserted' ELSE 'updated' END AS merge_action"""
    totals = (F.sum(name).alias(name) for name in COUNTS)
    return add_rate_percentages(
        counts.groupBy("prop_id").agg(*totals, F.expr(action_sql))
    )


def hotel_rates_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the delivered rows into each hotel's stored counts and rates.

    ``merge_action`` is the net effect of all deliveries: 'inserted', 'updated' or 'unchanged'.
    """
    path = OutputStore(spark, output_dir).path("merged_hotel_rates")
    table = KeyedTable(spark, path, _HOTEL_RATES_SCHEMA, ["prop_id"])
    return merge_new_lines(
        input_dir, table, _aggregate_hotel_counts, _merge_hotel_counts
    )


def _add_version_columns(rows: DataFrame, origin: str) -> DataFrame:
    is_delivered = origin == "log_lines"
    return (rows if is_delivered else nan_to_null(rows)).selectExpr(
        *log_text.DELIVERED.names,
        f"'{origin}' AS origin",
        f"{'line_no' if is_delivered else 'row_id'} AS sequence_no",
        "1L AS version_count",
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Keep the latest version per key. Duplicates are rare, so aggregate keys, not wide rows."""
    max_line_no_sql = "max(if(origin = 'log_lines', sequence_no, NULL))"
    duplicate_keys_df = (
        versions.groupBy(*_LOG_MERGE_KEYS)
        .agg(
            F.expr("sum(version_count) AS all_versions"),
            F.expr(f"{max_line_no_sql} IS NOT NULL AS delivery_wins"),
            F.expr(f"coalesce({max_line_no_sql}, max(sequence_no)) AS winning_no"),
        )
        .filter("all_versions > 1")
    )
    return (
        skew_aware_join(
            versions,
            materialize(duplicate_keys_df),
            _LOG_MERGE_KEYS,
            spread_by=["sequence_no"],
        )
        .filter(
            "(sequence_no = winning_no AND (origin = 'log_lines') = delivery_wins) IS NOT FALSE"
        )
        .withColumn("version_count", F.coalesce("all_versions", "version_count"))
    )


def log_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert resent rows and late-arriving bookings into a log keyed by search and hotel.

    Each key keeps its latest delivered line, falling back to its last row in ``search_log``.
    """
    table = KeyedTable(
        spark,
        OutputStore(spark, output_dir).path("keyed_log"),
        _KEYED_LOG_SCHEMA,
        _LOG_MERGE_KEYS,
    )
    return merge_new_lines(
        input_dir, table, _add_version_columns, _get_latest_versions
    ).drop("sequence_no")
