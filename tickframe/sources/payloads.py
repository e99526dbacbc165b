"""Reading captured feed responses into raw tick rows.

A response body is a JSON array of tick records whose values are strings.
Bodies are parsed JVM-side with ``from_json`` against a declared record
schema of strings, so a JSON number keeps its text, a missing key or JSON
null gives null and unknown keys are ignored. Responses that cannot be used
are kept, with the reason, in a quarantine table instead of being dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.schema import PAYLOAD_RECORD_SCHEMA, TICK_FIELDS

BODY_SCHEMA = T.ArrayType(PAYLOAD_RECORD_SCHEMA)

# A bare JSON number in value position (after a key's closing quote and a
# colon). Quoting it before parsing keeps the number's text exactly as
# written (``1.50`` stays ``1.50``, ``1e3`` stays ``1e3``).
BARE_NUMBER_VALUE = r'((?<!\\)"\s*:\s*)(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)(\s*[,}])'

# JSON as its standard has it: double quotes only, no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

PAYLOAD_COLUMNS = ["response_id", "symbol", "position", *TICK_FIELDS]
REJECT_COLUMNS = ["response_id", "symbol", "status", "reason"]


def classify_responses(responses: DataFrame) -> DataFrame:
    """Each response with its parsed ``records`` (usable ones) or its reject ``reason``.

    The bodies are parsed in their own projection and later steps read the
    parsed columns. ``from_json`` yields NULL for text that is not valid JSON,
    but it stops after the first value. The body is therefore also read as the
    first of two array elements, the second being the body's digest: only one
    whole value, with nothing after it, leaves the digest in second place. A
    lone object would be read as a one-element array, so the body must open
    with a bracket; a JSON null element gives a NULL struct, which is refused too.
    """
    body = F.col("body")
    digest = F.md5(body)
    framed = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), digest, F.lit('"]')), "array<string>", STRICT_JSON)
    quoted = F.regexp_replace(body, BARE_NUMBER_VALUE, '$1"$2"$3')
    parsed = responses.select(
        "response_id", "symbol", "status", "body",
        (body.rlike(r"^[ \t\r\n]*\[") & F.get(framed, F.lit(1)).eqNullSafe(digest)).alias("_one_array"),
        F.when(F.col("status") == 200, F.from_json(quoted, BODY_SCHEMA, STRICT_JSON)).alias("_parsed"),
    )
    usable = (F.col("status") == 200) & F.col("_one_array") & F.col("_parsed").isNotNull() & ~F.exists(
        "_parsed", lambda r: r.isNull())
    checked = parsed.select(
        "response_id", "symbol", "status", "body", F.when(usable, F.col("_parsed")).alias("records")
    )
    reason = (
        F.when(F.col("status").isNull(), F.lit("no_response"))
        .when(F.col("status") != 200, F.lit("http_status"))
        .when(F.col("records").isNull(), F.lit("malformed"))
    )
    return checked.withColumn("reason", reason)


def payload_rows(classified: DataFrame) -> DataFrame:
    """One raw tick row per record of a usable response, with its 0-based position.

    An unusable response has NULL records, which ``posexplode`` turns into no
    rows, so no filter is needed (a filter would be pushed below the parse
    and repeat it).
    """
    exploded = classified.select(
        "response_id", "symbol", F.posexplode("records").alias("position", "record")
    )
    return exploded.select(
        "response_id", "symbol", F.col("position").cast("int").alias("position"),
        *[F.col(f"record.{f}").alias(f) for f in TICK_FIELDS],
    )


def rejected_bodies(classified: DataFrame) -> DataFrame:
    """The responses that cannot be loaded, with status and body as given and the reason.

    The filter reads the reason behind a generator, so it stays above the
    parse instead of being pushed below it with a copy of the parse.
    """
    kept = classified.select(F.inline(F.array(F.struct(*REJECT_COLUMNS, "body"))))
    return kept.where(F.col("reason").isNotNull())


def payload_rejects(classified: DataFrame) -> DataFrame:
    """The responses that cannot be loaded, with status as given and the reason."""
    return rejected_bodies(classified).select(*REJECT_COLUMNS)
