"""Reconcile the output topic against the report lines."""

import logging
import re
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline import schemas
from dewline.functions.texts import REPORT_LINE_TEMPLATE
from dewline.sources.folders import materialize
from dewline.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_JOIN_KEYS = ["window_time", "device_type"]
_MEASURES = ["avg_temperature", "median_humidity"]
# Regex pattern and data type of each field in a report line.
_LINE_FIELDS = {
    "window_time": (r"\d\d:\d\d", "string"),
    "device_type": (".*", "string"),
    "events_count": (r"\d{1,18}", "long"),
    **dict.fromkeys(_MEASURES, (r"-?\d+\.\d", "double")),
}


def audit_outputs(
    messages_df: DataFrame,
    lines_df: DataFrame,
    quarantine_dir: str,
    template: str = REPORT_LINE_TEMPLATE,
) -> DataFrame:
    """Count matching messages (`payload`) and lines (`line`) per window label and type name.

    The records have no date, so all days are aggregated together. Messages and lines are matched
    one-to-one when both measures are equal. A message with a null measure is expected to have no
    line. Malformed records are written to `quarantine_dir` and their count is logged.
    """
    records_df = materialize(
        _audit_rows_from_messages(messages_df).unionByName(
            _audit_rows_from_lines(lines_df, template)
        )
    )
    malformed_df = records_df.filter(F.col("unreadable").isNotNull()).select(
        "is_line", "unreadable"
    )
    VersionedTable(records_df.sparkSession, quarantine_dir, malformed_df.schema).commit(
        malformed_df
    )
    if malformed_count := malformed_df.count():
        log.warning(
            "%d texts cannot be read; they are in %s", malformed_count, quarantine_dir
        )

    by_key_and_measures = records_df.filter(F.col("unreadable").isNull()).groupBy(
        *_JOIN_KEYS, *_MEASURES
    )
    counts_df = by_key_and_measures.agg(
        F.count_if(~F.col("is_line")).alias("messages"),
        F.count_if("is_line").alias("lines"),
        F.sum("events_count").alias("events"),
    )
    has_null_measure = (
        F.col("avg_temperature").isNull() | F.col("median_humidity").isNull()
    )
    audit_df = counts_df.groupBy(_JOIN_KEYS).agg(
        F.sum("messages").alias("messages"),
        F.sum("lines").alias("lines"),
        F.sum(F.when(has_null_measure, F.col("messages")).otherwise(0)).alias(
            "null_messages"
        ),
        F.sum(F.least("messages", "lines")).alias("matched"),
        F.sum("events").alias("reported_events"),
    )
    matched_count = F.col("matched")
    complete_count = F.col("messages") - F.col("null_messages")
    return audit_df.withColumn(
        "consistent",
        (matched_count == F.col("lines")) & (matched_count == complete_count),
    )


def _audit_rows_from_messages(messages_df: DataFrame) -> DataFrame:
    schema = f"{schemas.AGGREGATE_PAYLOAD_SCHEMA}, corrupt string"
    fields = F.from_json("payload", schema, {"columnNameOfCorruptRecord": "corrupt"})
    is_malformed = F.col("corrupt").isNotNull() | F.concat(*_JOIN_KEYS).isNull()
    return messages_df.select("payload", F.inline(F.array(fields))).select(
        *_JOIN_KEYS,
        *_MEASURES,
        F.lit(0).alias("events_count"),
        F.lit(False).alias("is_line"),
        _text_if_unreadable(is_malformed, "payload"),
    )


def _audit_rows_from_lines(lines_df: DataFrame, template: str) -> DataFrame:
    parts = [(literal, name) for literal, name, _, _ in Formatter().parse(template)]
    regex_parts = (
        re.escape(literal) + (f"({_LINE_FIELDS[name][0]})" if name else "")
        for literal, name in parts
    )
    pattern = rf"(?s)\A{''.join(regex_parts)}\z"
    fields = [
        F.regexp_extract("line", pattern, group_index)
        .try_cast(_LINE_FIELDS[name][1])
        .alias(name)
        for group_index, name in enumerate((name for _, name in parts if name), 1)
    ]
    is_malformed = ~F.col("line").rlike(pattern).eqNullSafe(True)
    return lines_df.select(
        *fields, F.lit(True).alias("is_line"), _text_if_unreadable(is_malformed, "line")
    )


def _text_if_unreadable(is_malformed: Column, text_col: str) -> Column:
    return F.when(is_malformed, F.coalesce(text_col, F.lit(""))).alias("unreadable")
