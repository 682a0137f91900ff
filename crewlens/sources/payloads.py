"""Parse raw API responses: JSON envelopes of the form {"total_records": n, "data": [record, ...]}.

The envelope and its records are parsed separately. A malformed envelope rejects the whole response,
while an invalid value inside a record only nulls that field.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    format_string,
    from_json,
    get,
    lit,
    md5,
    posexplode,
    regexp_replace,
    when,
    zip_with,
)
from pyspark.sql.types import StructField

from crewlens.functions.parsing import null_if_infinite, strict_cast
from crewlens.functions.reuse import evaluate_once
from crewlens.runtime.scratch import materialize_table
from crewlens.runtime.sizes import repartition_if_small
from crewlens.schemas import (
    API_PAYLOADS,
    DATE,
    DOUBLE,
    ENDPOINT_RECORDS,
    STRING,
    build_schema,
)

HTTP_OK = 200

# Sort order for deduplication: the last record for each ID is the current version.
PULL_ORDER = ("pulled_at", "payload_id", "position")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
# from_json ignores trailing content after the first value, so each body is wrapped in an array and
# followed by a sentinel: its own hash, which the body cannot contain. The body is exactly one
# complete JSON value only if the second array element is that sentinel. Any JSON value can be
# parsed as a string, so `data` is the only field whose type can cause a parse failure.
_BODY_WRAPPER_TEMPLATE = '{"framed_body":[%s,{"end_of_frame":"%s"}]}'
_ENVELOPE_SCHEMA = (
    "struct<total_records: string, data: array<string>, end_of_frame: string>"
)
_BODY_WRAPPER_SCHEMA = f"framed_body array<{_ENVELOPE_SCHEMA}>, unreadable string"
# Matches a JSON string, capturing its content only if it is an object key.
_JSON_STRING_PATTERN = r'"(?:((?:[^"\\]++|\\.)*+)"(?=\s*+:)|(?:[^"\\]++|\\.)*+")'


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Add `status`, `declared_records`, `received_records` and raw `records` to each payload.

    'http_error' and 'malformed' payloads are rejected and have null `records`. Accepted payloads
    are 'no_total', 'mismatch' or 'ok' when the declared record count is missing, wrong or correct.
    """
    is_http_ok = col("http_status").eqNullSafe(HTTP_OK)
    body = when(is_http_ok, col("body"))
    envelope = col("envelope")
    stripped = col("bare")
    wrapper = from_json(
        format_string(_BODY_WRAPPER_TEMPLATE, body, "mark"),
        _BODY_WRAPPER_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    parsed_body, sentinel = (get("frame.framed_body", index) for index in (0, 1))
    is_complete = col("frame.unreadable").isNull() & (
        sentinel["end_of_frame"] == col("mark")
    )

    # Once parsed as a string, a quoted number or object is indistinguishable from an unquoted one.
    # Reparse any body that might contain one with its string values emptied.
    quoted_total = concat(lit('"'), envelope["total_records"], lit('"'))
    needs_reparse = envelope["data"].isNotNull() & (
        body.contains("\\") | body.contains(quoted_total)
    )
    reparsed = from_json(
        regexp_replace(body, _JSON_STRING_PATTERN, '"$1"'),
        _ENVELOPE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    records = zip_with(
        envelope["data"],
        stripped["data"],
        lambda text, stripped_text: when(stripped_text.startswith("{"), text),
    )
    has_total = envelope["data"].isNotNull() & stripped["total_records"].rlike(
        r"\A-?[0-9]++\z"
    )
    declared_count = when(has_total, stripped["total_records"].try_cast("long"))
    received_count = array_size(envelope["data"]).cast("long")
    return (
        repartition_if_small(payloads, "payload_id")
        .withColumn("mark", md5(body))
        .withColumn("frame", evaluate_once(wrapper))
        .withColumn("envelope", when(is_complete, parsed_body))
        .withColumn(
            "bare", evaluate_once(when(needs_reparse, reparsed).otherwise(envelope))
        )
        .select(
            *payloads.columns,
            records.alias("records"),
            declared_count.alias("declared_records"),
            received_count.alias("received_records"),
            when(~is_http_ok, "http_error")
            .when(received_count.isNull(), "malformed")
            .when(declared_count == received_count, "ok")
            .when(has_total, "mismatch")
            .otherwise("no_total")
            .alias("status"),
        )
    )


def is_rejected() -> Column:
    """Return a predicate matching payloads that failed validation."""
    return col("received_records").isNull()


def validate_and_materialize(payloads: DataFrame) -> DataFrame:
    """Materialize `validate_payloads` for reuse, retaining `body` only for rejected payloads."""
    body = when(is_rejected(), col("body"))
    return materialize_table(validate_payloads(payloads).withColumn("body", body))


def get_rejected_payloads(validated: DataFrame) -> DataFrame:
    """Return rejected payloads with their original columns and a rejection `reason`."""
    return validated.where(is_rejected()).select(
        *API_PAYLOADS.names, col("status").alias("reason")
    )


def parse_endpoint_records(validated: DataFrame, endpoint: str) -> DataFrame:
    """Explode an endpoint's accepted payloads into typed records with a 1-based `position`.

    Missing fields and invalid numeric or date values become null.
    """
    record_schema = ENDPOINT_RECORDS[endpoint]
    json_schema = build_schema(
        **{
            field.name: STRING if field.dataType == DATE else field.dataType
            for field in record_schema
        }
    )
    return (
        validated.where(col("endpoint") == endpoint)
        .select("payload_id", "pulled_at", posexplode("records").alias("index", "text"))
        .withColumn(
            "record",
            evaluate_once(from_json("text", json_schema, _STRICT_JSON_OPTIONS)),
        )
        .select(
            "payload_id",
            (col("index") + 1).alias("position"),
            "pulled_at",
            *(_parse_field(field).alias(field.name) for field in record_schema),
        )
    )


def _parse_field(field: StructField) -> Column:
    value = col(f"record.{field.name}")
    if field.dataType == DATE:
        return strict_cast(value, DATE)
    return null_if_infinite(value) if field.dataType == DOUBLE else value
