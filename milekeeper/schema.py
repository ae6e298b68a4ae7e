"""Schemas for the loyalty programme's four raw feeds and their four typed target tables."""

from __future__ import annotations

from dataclasses import dataclass, field

MEMBER = "loyalty_number"
ROW_ID = "row_id"

MONEY = "decimal(12,2)"

# Cleaning uses wider numeric types than the target tables, so that an out-of-range value reaches
# the load step and is rejected there with a reason.
_CLEAN_TYPES = {"int": "bigint", MONEY: "decimal(28,2)"}
_SCALES = {"int": 0, MONEY: 2}


@dataclass(frozen=True)
class Field:
    """A typed column and its constraints. `check` is a SQL predicate; nulls pass the check."""

    name: str
    type: str
    required: bool = True
    max_chars: int | None = None
    max_bytes: int | None = None
    check: str | None = None

    @property
    def clean_type(self) -> str:
        return _CLEAN_TYPES.get(self.type, self.type)

    @property
    def scale(self) -> int | None:
        """The decimal scale of an amount, or None for keys, strings and dates."""
        return _SCALES.get(self.type)


@dataclass(frozen=True)
class Table:
    """A typed table schema. String key columns are case- and accent-insensitive."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def attributes(self) -> list[str]:
        return [f.name for f in self.fields if f.name not in self.key]

    @property
    def texts(self) -> list[str]:
        return [f.name for f in self.fields if f.type == "string"]

    @property
    def amounts(self) -> list[Field]:
        return [f for f in self.fields if f.scale is not None]

    @property
    def types(self) -> dict[str, str]:
        return {f.name: f.type for f in self.fields}

    @property
    def clean_types(self) -> dict[str, str]:
        return {f.name: f.clean_type for f in self.fields}


@dataclass(frozen=True)
class Feed:
    """A raw input schema: string columns, plus a `row_id` that records the source row order.

    `csv_names` maps a column name to its normalised CSV header where the two differ.
    """

    name: str
    columns: tuple[str, ...]
    csv_names: dict[str, str] = field(default_factory=dict, hash=False)

    @property
    def headers(self) -> list[str]:
        return [self.csv_names.get(column, column) for column in self.columns]

    @property
    def types(self) -> dict[str, str]:
        return {ROW_ID: "bigint"} | dict.fromkeys(self.columns, "string")


def to_ddl(types: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {type_}" for name, type_ in types.items())


def _non_negative_field(name: str, type_: str) -> Field:
    return Field(name, type_, check=f"{name} >= 0")


LOYALTY = Table(
    "loyalty",
    key=(MEMBER,),
    fields=(
        Field(MEMBER, "bigint"),
        Field("country", "string", max_chars=100),
        Field("province", "string", max_chars=100),
        Field("city", "string", max_chars=100),
        Field("postal_code", "string", max_chars=20),
        Field("gender", "string", max_chars=20),
        Field("education", "string", max_chars=50),
        _non_negative_field("salary", MONEY),
        Field("marital_status", "string", max_chars=30),
        Field("loyalty_card", "string", max_chars=30),
        _non_negative_field("clv", MONEY),
        Field("enrollment_type", "string", max_chars=50),
        Field("enrollment_date", "date"),
        Field(
            "cancellation_date",
            "date",
            required=False,
            check="cancellation_date >= enrollment_date",
        ),
    ),
)

ACTIVITY = Table(
    "activity",
    key=(MEMBER, "activity_date"),
    fields=(
        Field(MEMBER, "bigint"),
        Field("activity_date", "date"),
        _non_negative_field("total_flights", "int"),
        _non_negative_field("distance", "int"),
        _non_negative_field("points_accumulated", MONEY),
        _non_negative_field("points_redeemed", "int"),
        _non_negative_field("dollar_cost_points_redeemed", MONEY),
    ),
)

CALENDAR = Table(
    "calendar",
    key=("date",),
    fields=(
        Field("date", "date"),
        Field("start_of_year", "date"),
        Field("start_of_quarter", "date"),
        Field("start_of_month", "date"),
    ),
)

DICTIONARY = Table(
    "dictionary",
    key=("table_name", "field"),
    fields=(
        Field("table_name", "string", max_chars=100),
        Field("field", "string", max_chars=100),
        Field("description", "string", max_bytes=65_535),
    ),
)

# In load order: members must be loaded before the activity that references them.
TABLES = (LOYALTY, CALENDAR, ACTIVITY, DICTIONARY)

MEASURES = tuple(ACTIVITY.attributes)

MEMBER_FEED = Feed(
    "members",
    columns=(
        MEMBER,
        "country",
        "province",
        "city",
        "postal_code",
        "gender",
        "education",
        "salary",
        "marital_status",
        "loyalty_card",
        "clv",
        "enrollment_type",
        "enrollment_year",
        "enrollment_month",
        "cancellation_year",
        "cancellation_month",
    ),
)

ACTIVITY_FEED = Feed(
    "activity",
    columns=(MEMBER, "activity_year", "activity_month", *MEASURES),
    csv_names={"activity_year": "year", "activity_month": "month"},
)

CALENDAR_FEED = Feed(
    "calendar",
    columns=("calendar_date", "start_of_year", "start_of_quarter", "start_of_month"),
    csv_names={"calendar_date": "date"},
)

DICTIONARY_FEED = Feed(
    "dictionary",
    columns=("table_name", "field_name", "description"),
    csv_names={"table_name": "table", "field_name": "field"},
)

FEEDS = (MEMBER_FEED, ACTIVITY_FEED, CALENDAR_FEED, DICTIONARY_FEED)
