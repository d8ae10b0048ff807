"""Validate rows against the column constraints of a relational copy of the warehouse."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableConstraints:
    """A table's maximum string lengths, in code points, and the columns that must be 32-bit integers."""

    name: str
    lengths: Mapping[str, int]
    integers: tuple[str, ...] = ("quantity",)

    def column_types(self) -> dict[str, str]:
        """Return the SQL type of each constrained column."""
        varchar_types = {
            name: f"VARCHAR({max_length})" for name, max_length in self.lengths.items()
        }
        return varchar_types | dict.fromkeys(self.integers, "INTEGER")

    def fitting(self, df: DataFrame) -> DataFrame:
        """Return the rows that satisfy all constraints, cast to their declared types."""
        return df.filter(~self._has_problem()).withColumns(
            {name: F.col(name).cast("int") for name in self.integers}
        )

    def misfits(self, df: DataFrame) -> DataFrame:
        """Return the invalid rows, neither truncated nor rounded, with their violations in ``problems``."""
        return df.filter(self._has_problem()).withColumn(
            "problems", F.array_compact(F.array(*self._problems()))
        )

    def problem_list(self, invalid_rows: DataFrame) -> DataFrame:
        """Explode invalid rows into one row per constraint violation."""
        return invalid_rows.select(
            F.lit(self.name).alias("table_name"), "line_id", F.inline("problems")
        )

    def _has_problem(self) -> Column:
        return F.expr(
            f"({' OR '.join(condition for _, _, condition in self._checks())}) IS TRUE"
        )

    def _problems(self) -> list[Column]:
        return [
            F.expr(
                f"IF({condition}, struct('{name}' AS column_name, '{violation}' AS problem), NULL)"
            )
            for name, violation, condition in self._checks()
        ]

    def _checks(self) -> Iterator[tuple[str, str, str]]:
        """Yield the column name, violation type and SQL failure condition of each constraint."""
        for name, max_length in self.lengths.items():
            # Check the byte length first because it is essentially free and rules out nearly every value.
            yield name, "too_long", f"octet_length({name}) > {max_length} AND length({name}) > {max_length}"
        for name in self.integers:
            yield name, "not_integer", f"{name} <> rint({name}) OR {name} < {-(2**31)} OR {name} >= {2**31}"


# Maximum column lengths for the two line-level tables.
DETAIL_CONSTRAINTS = TableConstraints(
    "detail",
    {
        "order_id": 100,
        "sku": 100,
        "category": 100,
        "size": 50,
        "status": 100,
        "fulfilment": 100,
    },
)
INTERNATIONAL_CONSTRAINTS = TableConstraints(
    "international", {"customer": 200, "sku": 100}
)
