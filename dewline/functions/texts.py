"""Formatting of job output as JSON payloads and console lines."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from dewline.schemas import MEASURES

# Event time and window label formats, and templates for the two console lines.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
WINDOW_LABEL_FORMAT = "HH:mm"
REPORT_LINE_TEMPLATE = (
    "окно {window_time} тип {device_type} событий {events_count} "
    "средняя темп {avg_temperature} медиана влажн {median_humidity}"
)
SUMMARY_LINE_TEMPLATE = (
    "за {seconds} секунд отправил {total} событий, темп около {avg_temperature}, "
    "влажность около {avg_humidity}, по типам {by_type}"
)

_KEEP_NULLS = {"ignoreNullFields": "false"}


def window_label(window_start: Column | str) -> Column:
    """Format the window start as a 24-hour label. Labels repeat daily, so never use them as keys."""
    return F.date_format(window_start, WINDOW_LABEL_FORMAT)


def reading_payload(*extra_cols: Column) -> Column:
    """Serialize a reading for the input topic. NaN and infinity are invalid JSON and become null."""
    fields = F.struct(
        "device_type_id",
        F.date_format("event_time", EVENT_TIME_FORMAT).alias("event_time"),
        *[
            F.when(F.abs(name) < float("inf"), F.col(name)).alias(name)
            for name in MEASURES
        ],
        *extra_cols,
    )
    return F.to_json(fields, _KEEP_NULLS)


def aggregate_payload() -> Column:
    """Serialize a window aggregate as JSON for the output topic."""
    fields = F.struct(
        "window_time",
        "device_type",
        _format_one_decimal("avg_temperature").alias("avg_temperature"),
        _format_one_decimal("median_humidity").alias("median_humidity"),
    )
    return F.to_json(fields, _KEEP_NULLS)


def format_report_line(template: str = REPORT_LINE_TEMPLATE) -> Column:
    """Format a window aggregate as a console line; null if any of its measures is null."""
    return _render_template(
        template,
        avg_temperature=_format_one_decimal("avg_temperature"),
        median_humidity=_format_one_decimal("median_humidity"),
    )


def format_summary_line(seconds: int, template: str = SUMMARY_LINE_TEMPLATE) -> Column:
    """Format a running summary as a console line."""
    return _render_template(
        template,
        seconds=F.lit(seconds),
        avg_temperature=_format_one_decimal("avg_temperature"),
        avg_humidity=_format_one_decimal("avg_humidity"),
    )


def _format_one_decimal(col_name: str) -> Column:
    """Cast to a decimal with scale 1 so it never prints with an exponent or as negative zero."""
    return F.col(col_name).cast("decimal(14,1)")


def _render_template(template: str, **values: Column) -> Column:
    """Fill each placeholder from `values`, falling back to the column of the same name."""
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(text))
        if name:
            parts.append(values.get(name, F.col(name)).cast("string"))
    return F.concat(*parts)
