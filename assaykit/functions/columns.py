"""Column selectors and row-wise expressions.

Selectors match names in Python, in stored order and case-sensitively: Spark resolves column names
case-insensitively, so a substring test such as ``'arom' in name`` must not be delegated to it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """A column reference that is safe for names holding dots, spaces or commas."""
    return F.col(f"`{name}`")


def with_prefix(columns: Iterable[str], prefix: str) -> list[str]:
    return [c for c in columns if c.startswith(prefix)]


def containing(columns: Iterable[str], part: str) -> list[str]:
    return [c for c in columns if part in c]


def present(columns: Iterable[str], wanted: Sequence[str]) -> list[str]:
    """The names of ``wanted`` that exist, in the order of ``columns``."""
    wanted_set = set(wanted)
    return [c for c in columns if c in wanted_set]


def balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum of many columns as a balanced tree, which keeps expression depth logarithmic on wide blocks."""
    terms = list(terms)
    if not terms:
        return F.lit(0)
    while len(terms) > 1:
        paired = [terms[i] + terms[i + 1] for i in range(0, len(terms) - 1, 2)]
        if len(terms) % 2:
            paired.append(terms[-1])
        terms = paired
    return terms[0]


def null_as_zero_sum(names: Sequence[str]) -> Column:
    """Row-wise sum where a missing value counts as 0; an empty list gives 0."""
    return balanced_sum([F.coalesce(col(c), F.lit(0)) for c in names])


def row_sum_and_std(names: Sequence[str]) -> tuple[Column, Column]:
    """Row-wise sum of the non-null values (0 when none) and their sample standard deviation.

    The deviation is computed from the mean in a second look at the same values, not as E[x²] − E[x]²,
    and is NULL below two values.
    """
    values = [col(c).cast("double") for c in names]
    count = balanced_sum([x.isNotNull().cast("int") for x in values])
    total = balanced_sum([F.coalesce(x, F.lit(0.0)) for x in values]).cast("double")
    mean = F.try_divide(total, count)
    squares = balanced_sum([F.coalesce((x - mean) * (x - mean), F.lit(0.0)) for x in values])
    return total, F.sqrt(F.try_divide(squares, F.greatest(count - 1, F.lit(0))))


def cast_double(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.withColumns({c: col(c).cast("double") for c in names})


def stack_columns(
    df: DataFrame, names: Sequence[str], key: str = "column", value: str = "value", keep: Sequence[str] = (), cast: str = "double"
) -> DataFrame:
    """Unpivot ``names`` into ``(key, value)`` rows with SQL ``stack``, carrying the ``keep`` columns along.

    ``stack`` is a single generator expression, which compiles far smaller code on wide tables than exploding
    an array of structs.
    """
    def literal(name: str) -> str:
        return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"

    if not names:
        return df.selectExpr(*[f"`{k}`" for k in keep], f"'' as `{key}`", f"cast(null as {cast}) as `{value}`").where("false")
    pairs = ", ".join(f"{literal(c)}, cast(`{c}` as {cast})" for c in names)
    return df.selectExpr(*[f"`{k}`" for k in keep], f"stack({len(names)}, {pairs}) as (`{key}`, `{value}`)")
