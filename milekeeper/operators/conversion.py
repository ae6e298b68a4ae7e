"""Row-level conversions and cleanup. None of these transformations shuffles or drops rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from milekeeper.errors import SchemaError
from milekeeper.functions import cells
from milekeeper.functions.amounts import null_if_negative, round_half_even
from milekeeper.functions.csv_text import standard_column_name
from milekeeper.schema import Field

# With more cell rules than this in one projection, the generated method exceeds the JVM's
# 8,000-byte JIT compilation limit and runs several times slower.
_RULES_PER_PROJECTION = 6


def add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so columns are computed before any downstream filter or join.

    Spark pushes down a filter on a derived column by inlining the column's expression, which
    doubles the cost of parsing. It does not push filters through a generator. A generator also
    blocks column pruning, so select the required columns first.
    """
    return df.selectExpr("inline(array(struct(*)))")


def apply_cell_rules(
    df: DataFrame, rules: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Replace each column that has a cell rule by the rule's result. Other columns pass through."""
    names = [name for name in df.columns if name in rules]
    for start in range(0, len(names), _RULES_PER_PROJECTION):
        batch = names[start : start + _RULES_PER_PROJECTION]
        df = add_pushdown_barrier(
            df.withColumns({name: rules[name](name) for name in batch})
        )
    return df


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its standard name."""
    return df.toDF(*normalize_column_names(df.columns))


def normalize_column_names(headers: Sequence[str]) -> list[str]:
    """Return each header's standard name. Raise `SchemaError` if any is empty or duplicated."""
    names = [standard_column_name(header) for header in headers]
    name_counts = Counter(names)
    invalid_headers = [
        header
        for header, name in zip(headers, names)
        if not name or name_counts[name] > 1
    ]
    if invalid_headers:
        raise SchemaError(
            f"headers without a usable name of their own: {invalid_headers}"
        )
    return names


def clean_strings(df: DataFrame) -> DataFrame:
    """Trim every string column and replace missing-value tokens with null."""
    return apply_cell_rules(
        df, {name: cells.text for name, dtype in df.dtypes if dtype == "string"}
    )


def null_negatives(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace negative values in the given columns with null."""
    return df.withColumns({name: null_if_negative(name) for name in columns})


def repair_date_order(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Set the end date to null where it is strictly before the start date."""
    return df.withColumn(end_col, expr(f"if({end_col} < {start_col}, NULL, {end_col})"))


def round_amounts(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Round each amount half to even at its field's scale and cast it to the field's clean type."""
    rounded = {f.name: round_half_even(f.name, f.scale, f.clean_type) for f in fields}
    return df.withColumns(rounded)


def cast_to(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Select only the given columns, in order, and cast them to the given types."""
    return df.selectExpr(
        *[f"cast({name} AS {dtype}) AS {name}" for name, dtype in dtypes.items()]
    )
