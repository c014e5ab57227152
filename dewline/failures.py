"""One-line summaries of Spark errors."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_ERRORS = (Py4JJavaError, PySparkException)

_CAUSE_PATTERN = re.compile(
    r"\b\w+(?:Error|Exception): (?!An (?:error|exception) )\S.*"
)


def extract_root_cause(error: Exception) -> str:
    """Return the last error in a mixed Java/Python stack trace, falling back to the first line."""
    trace = str(error).strip()
    return [trace.partition("\n")[0], *_CAUSE_PATTERN.findall(trace)][-1]
