"""Parse JSON scoring requests and build JSON responses, in batch or streaming jobs.

A request is ``{"records": [{source name: value, ...}, ...]}``. The first matching status applies:

``malformed``      invalid JSON or an unexpected structure
``empty``          no records, or only empty records
``missing_field``  a required column is missing from every record
``bad_value``      a record has no id, or a value of the wrong JSON type
``ok``             valid for scoring
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    col,
    collect_list,
    count,
    exists,
    expr,
    flatten,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from riskloom.functions.columns import quoted
from riskloom.functions.json_text import (
    is_given,
    json_elements,
    extract_json_fields,
    cast_json_value,
    parse_object,
)
from riskloom.schema import ID, UNLABELLED, Feed

RECORD_KEY = ("request_id", "record_no")


def parse_requests(
    requests: DataFrame, feed: Feed = UNLABELLED, may_repeat: bool = True
) -> DataFrame:
    """Return one row per request id: ``status``, ``record_count``, ``records`` and ``payload``.

    Accepted requests keep only their parsed records and rejected ones only their payload.
    Deduplication runs after parsing, which shuffles less data than the raw JSON would.
    It also sorts the parsed records, so disable ``may_repeat`` if ids are known to be unique.
    """
    elements = json_elements(parse_object(col("payload"), ["records"])["records"])
    raw_records = transform(
        "elements", lambda element: extract_json_fields(element, feed.source_types)
    )
    status = col("status")
    parsed_requests = (
        requests.withColumn("elements", elements)
        .withColumn("given", raw_records)
        .withColumns(
            {
                f"{sql_type}_given": _values_of_type(feed, sql_type)
                for sql_type in feed.value_types
            }
        )
        .withColumns(
            {
                f"{sql_type}_values": _convert_values(sql_type)
                for sql_type in feed.value_types
            }
        )
        .withColumn(
            "records",
            arrays_zip(*(f"{sql_type}_values" for sql_type in feed.value_types)),
        )
        .withColumn("status", _request_status(feed))
        .select(
            "request_id",
            "status",
            when(status != "malformed", size("given")).alias("record_count"),
            when(status == "ok", col("records")).alias("records"),
            when(status != "ok", col("payload")).alias("payload"),
        )
    )
    return (
        parsed_requests.dropDuplicates(["request_id"])
        if may_repeat
        else parsed_requests
    )


def rejected_requests(parsed_requests: DataFrame) -> DataFrame:
    return parsed_requests.filter(col("status") != "ok").select(
        "request_id", "status", "payload"
    )


def request_records(parsed_requests: DataFrame, feed: Feed = UNLABELLED) -> DataFrame:
    """Explode accepted requests into one typed transaction per record; missing keys become null."""
    records = parsed_requests.select(
        "request_id", posexplode("records").alias("record_no", "record")
    )
    columns = (
        f"record.{feed.slot(column)} AS {quoted(column)}" for column in feed.columns
    )
    return records.selectExpr(*RECORD_KEY, *columns)


def responses(parsed_requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Build one response per request, with decisions in the original record order.

    Each ``collect_list`` holds only one request's decisions, which are smaller than its payload.
    """
    decision = struct("record_no", ID, "fraud_probability", "recommended_action")
    predictions = transform(
        sort_array(collect_list(decision)),
        lambda item: struct(
            item[ID].alias(UNLABELLED.source_names[ID]),
            item["fraud_probability"].alias("fraud_probability"),
            item["recommended_action"].alias("recommended_action"),
        ),
    )
    ok_responses = decisions.groupBy("request_id", "threshold").agg(
        lit("ok").alias("status"),
        count("*").cast("int").alias("prediction_count"),
        to_json(struct("threshold", predictions.alias("predictions"))).alias(
            "response_json"
        ),
    )
    error_responses = (
        rejected_requests(parsed_requests)
        .drop("payload")
        .withColumn("prediction_count", lit(0))
    )
    return ok_responses.drop("threshold").unionByName(
        error_responses, allowMissingColumns=True
    )


def _values_of_type(feed: Feed, sql_type: str) -> Column:
    """Group each record's values of one type into an array so they can be cast together."""
    fields = ", ".join(
        f"record.{quoted(name)}" for name in feed.sources_of_type(sql_type)
    )
    return expr(f"transform(given, record -> array({fields}))")


def _convert_values(sql_type: str) -> Column:
    def cast_values(values: Column) -> Column:
        return transform(values, lambda value: cast_json_value(value, sql_type))

    return transform(f"{sql_type}_given", cast_values)


def _request_status(feed: Feed) -> Column:
    def any_record_has_field(column: str) -> Column:
        return exists(
            "given", lambda record: record[feed.source_names[column]].isNotNull()
        )

    def has_cast_error(sql_type: str) -> Column:
        raw_values, parsed_values = (
            flatten(f"{sql_type}_{suffix}") for suffix in ("given", "values")
        )
        return size(array_compact(parsed_values)) < size(F.filter(raw_values, is_given))

    has_any_key = exists("elements", lambda element: element != "{}")
    has_missing_field = array_contains(
        array(*map(any_record_has_field, feed.required)), False
    )
    has_missing_id = expr(f"exists(records, record -> record.{feed.slot(ID)} IS NULL)")
    has_type_mismatch = array_contains(
        array(*map(has_cast_error, feed.value_types)), True
    )
    return (
        when(isnull("given") | exists("given", isnull), "malformed")
        .when(has_missing_field, when(has_any_key, "missing_field").otherwise("empty"))
        .when(has_missing_id | has_type_mismatch, "bad_value")
        .otherwise("ok")
    )
