"""The data dictionary: the schema of each feed and the roles of its columns.

Files and JSON requests identify columns by their case-sensitive *source names*. Internally,
the library uses the lowercase source name.
"""

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.errors import ParseException
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StringType, StructType

from riskloom.errors import ConfigurationError, MissingColumnsError

ID = "transactionid"
TIME = "transactiondt"
AMOUNT = "transactionamt"
LABEL = "isfraud"
ACCOUNT = "card1"
DEVICE = "deviceinfo"
REVIEW_FLAG = "flagged_for_review"
RECIPIENT_AGE = "recipient_account_age_days"
SENDER_HISTORY = "sender_prev_txn_count"

# Identifies a row's source table after a union: 'train' or 'test'.
DATASET = "dataset"
# Lists the declared columns missing from a row's source file, as opposed to present but null.
ABSENT_COLUMNS = "absent_columns"

VELOCITY_COUNTS = tuple(f"c{i}" for i in range(1, 9))
DAY_GAPS = tuple(f"d{i}" for i in range(1, 6))
MATCH_FLAGS = tuple(f"m{i}" for i in range(1, 7))
ANONYMOUS_MEASURES = tuple(f"v{i}" for i in range(1, 21))
DEVICE_COLUMNS = ("devicetype", DEVICE)
SESSION_MEASURES = tuple(f"id_{i:02}" for i in range(1, 12))


@dataclass(frozen=True)
class Feed:
    """An input table's name, its SQL types by source name, and its required columns."""

    name: str
    source_types: Mapping[str, str]
    required: tuple[str, ...]
    # Maps the source name of each user-defined column to its internal name.
    extras: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def types(self) -> dict[str, str]:
        return {
            column: self.source_types[source]
            for column, source in self.source_names.items()
        }

    @cached_property
    def source_names(self) -> dict[str, str]:
        return {
            self.extras.get(source, source.lower()): source
            for source in self.source_types
        }

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def value_types(self) -> list[str]:
        return sorted(set(self.source_types.values()))

    @property
    def ddl(self) -> str:
        """The feed's schema as a DDL string, using lowercase source names."""
        return ", ".join(
            f"`{source.lower()}` {sql_type}"
            for source, sql_type in self.source_types.items()
        )

    def with_extras(self, columns_ddl: str, reserved: Collection[str] = ()) -> "Feed":
        """Return this feed with extra optional columns, such as ``"Merchant string, basket int"``.

        All numeric types are read as doubles. An internal name that is ``reserved`` or already
        in use is prefixed with ``extra_``.
        """
        feed = self
        for source, sql_type in _parse_declared_types(columns_ddl):
            if source.lower() in map(str.lower, feed.source_types):
                raise ConfigurationError(f"{self.name} already has a column {source}")
            column = re.sub("[^a-z0-9]", "_", source.lower())
            while column in reserved or column in feed.types or not column[0].isalpha():
                column = f"extra_{column}"
            types = {**feed.source_types, source: sql_type}
            extras = {**feed.extras, source: column}
            feed = replace(feed, source_types=types, extras=extras)
        return feed

    def sources_of_type(self, sql_type: str) -> list[str]:
        return [
            source
            for source, declared_type in self.source_types.items()
            if declared_type == sql_type
        ]

    def slot(self, column: str, suffix: str = "values") -> str:
        """Return SQL that reads a column from a parsed row's per-type ``<type>_<suffix>`` array."""
        sql_type = self.types[column]
        index = self.sources_of_type(sql_type).index(self.source_names[column])
        return f"{sql_type}_{suffix}[{index}]"


def _parse_declared_types(columns_ddl: str) -> Iterable[tuple[str, str]]:
    try:
        schema = StructType.fromDDL(f"struct<{columns_ddl}>")
    except ParseException as error:
        raise ConfigurationError(
            f"Declare columns as 'name type, ...': {columns_ddl}"
        ) from error
    for column in schema:
        if not isinstance(column.dataType, (NumericType, StringType, BooleanType)):
            raise ConfigurationError(
                f"{column.name} must be a number, a string or a boolean"
            )
        is_numeric = isinstance(column.dataType, NumericType)
        yield column.name, "double" if is_numeric else column.dataType.typeName()


def _block_types(columns: Iterable[str], sql_type: str) -> dict[str, str]:
    return {column.upper(): sql_type for column in columns}


def _feed_with_required_columns(name: str, **types: str) -> Feed:
    return Feed(name, types, required=tuple(types))


# Transaction columns, in data dictionary order.
_TRANSACTION_TYPES = {
    "TransactionID": "bigint",
    "TransactionDT": "bigint",
    "TransactionAmt": "double",
    "country": "string",
    "currency": "string",
    "channel": "string",
    "card_type": "string",
    "card_bank": "string",
    "card1": "bigint",
    "card2": "double",
    "card3": "double",
    "card5": "double",
    "addr1": "double",
    "addr2": "double",
    "dist1": "double",
    "dist2": "double",
    "P_emaildomain": "string",
    "R_emaildomain": "string",
    RECIPIENT_AGE: "bigint",
    SENDER_HISTORY: "bigint",
    **_block_types(VELOCITY_COUNTS, "bigint"),
    **_block_types(DAY_GAPS, "double"),
    **_block_types(MATCH_FLAGS, "string"),
    **_block_types(ANONYMOUS_MEASURES, "double"),
    REVIEW_FLAG: "double",
}
_SCORING_REQUIRED_COLUMNS = (
    ID,
    AMOUNT,
    "country",
    "channel",
    SENDER_HISTORY,
    RECIPIENT_AGE,
)

UNLABELLED = Feed("txn_test", _TRANSACTION_TYPES, _SCORING_REQUIRED_COLUMNS)
LABELLED = Feed(
    "txn_train",
    {**_TRANSACTION_TYPES, "isFraud": "int"},
    (*_SCORING_REQUIRED_COLUMNS, TIME, LABEL),
)
SESSIONS = Feed(
    "identity_sessions",
    {
        "TransactionID": "bigint",
        "DeviceType": "string",
        "DeviceInfo": "string",
        **dict.fromkeys(SESSION_MEASURES, "double"),
    },
    required=(ID,),
)
MODEL_INPUTS = (LABELLED, UNLABELLED, SESSIONS)

TRANSACTION_FILES = _feed_with_required_columns(
    "txn_files",
    file_id="bigint",
    file_name="string",
    arrived_at="timestamp",
    csv_text="string",
)
SESSION_FILES = _feed_with_required_columns("identity_files", **TRANSACTION_FILES.types)
REQUESTS = _feed_with_required_columns(
    "score_requests", request_id="bigint", received_at="timestamp", payload="string"
)
SCORES = _feed_with_required_columns(
    "score_archive",
    transactionid="bigint",
    run_id="bigint",
    scored_at="timestamp",
    score="double",
)
RUNS = _feed_with_required_columns(
    "model_runs",
    run_id="bigint",
    from_dt="bigint",
    until_dt="bigint",
    summary_json="string",
)
OUTCOMES = _feed_with_required_columns(
    "review_outcomes",
    outcome_id="bigint",
    transactionid="bigint",
    outcomedt="bigint",
    reported_by="string",
    isfraud="int",
)


def require_columns(
    columns: Iterable[str], feed: Feed, input_name: str = "The input"
) -> None:
    """Raise ``MissingColumnsError`` if ``columns`` lacks any of the feed's required columns."""
    columns = set(columns)
    missing = [
        feed.source_names[column] for column in feed.required if column not in columns
    ]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks required columns: {', '.join(missing)}"
        )


def category_columns(transactions: DataFrame) -> list[str]:
    """Return the string and boolean columns, excluding match flags and outcomes."""
    excluded = {DATASET, LABEL, REVIEW_FLAG, *MATCH_FLAGS}
    return [
        column.name
        for column in transactions.schema
        if isinstance(column.dataType, (StringType, BooleanType))
        and column.name not in excluded
    ]


def numeric_columns(transactions: DataFrame) -> list[str]:
    """Return the numeric columns, excluding the ID and the label."""
    return [
        column.name
        for column in transactions.schema
        if isinstance(column.dataType, NumericType) and column.name not in (ID, LABEL)
    ]


def passthrough_columns(transactions: DataFrame) -> list[str]:
    """Return the numeric columns that are passed to the model unchanged.

    Counts and account maturity are used only through derived features. The review flag is set
    after fraud is suspected, so it would leak the label.
    """
    excluded = {REVIEW_FLAG, RECIPIENT_AGE, SENDER_HISTORY, *VELOCITY_COUNTS}
    return [
        column for column in numeric_columns(transactions) if column not in excluded
    ]


def session_measures(sessions: DataFrame) -> list[str]:
    """Return the numeric ``id_`` columns of a session table, including user-defined ones."""
    return [column for column in numeric_columns(sessions) if column.startswith("id_")]


def present_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the order given."""
    available = set(df.columns)
    return [column for column in columns if column in available]
