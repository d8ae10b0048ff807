"""Small test datasets. All names, orders and malformed values are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hemline.functions.parsing import NULL_TOKENS
from hemline.runtime import create_local_dataframe
from hemline.sources import landing
from hemline.sources.csv_feeds import INTERNATIONAL_LAYOUT, MARKETPLACE_LAYOUT
from hemline.sources.warehouse import DETAIL_SCHEMA

MARKETPLACE_HEADER = ",".join(MARKETPLACE_LAYOUT.header)
INTERNATIONAL_HEADER = ",".join(INTERNATIONAL_LAYOUT.header)

NAN = float("nan")

_COMMON_DEFAULTS = {
    "order_id": "A",
    "sku": "K-M",
    "category": "kurta",
    "size": "M",
    "amount": 100.0,
    "b2b": False,
}
_COMMON_DEFAULTS |= {"status": "Shipped", "fulfilment": "Merchant"}
_ORDER_LINE_DEFAULTS = {
    **_COMMON_DEFAULTS,
    "order_date": "04-30-23",
    "qty": 1.0,
    "received_at": datetime(2023, 4, 30, 12),
}
_DETAIL_LINE_DEFAULTS = {**_COMMON_DEFAULTS, "date": date(2023, 4, 30), "quantity": 1.0}
_INVOICE_LINE_DEFAULTS = {
    "invoice_date": "04-30-23",
    "customer": "Loom",
    "sku": "K-M",
    "pcs": "1",
    "rate": "10",
}
_INVOICE_LINE_DEFAULTS |= {"gross_amt": "10", "received_at": datetime(2023, 4, 30, 12)}


def _make_df(
    spark: SparkSession, rows: Iterable[Mapping], defaults: Mapping, schema: str
) -> DataFrame:
    return create_local_dataframe(
        spark,
        [
            {**defaults, "line_id": line_id, **row}
            for line_id, row in enumerate(rows, 1)
        ],
        schema,
    )


def make_raw_orders(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build raw order lines, with each mapping overriding the defaults for a shipped order."""
    return _make_df(spark, rows, _ORDER_LINE_DEFAULTS, landing.MARKETPLACE_SCHEMA)


def make_raw_invoices(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return _make_df(spark, rows, _INVOICE_LINE_DEFAULTS, landing.INTERNATIONAL_SCHEMA)


def make_detail_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return _make_df(spark, rows, _DETAIL_LINE_DEFAULTS, DETAIL_SCHEMA)


def generate_training_rows(count: int, seed: int = 1) -> list[dict]:
    """Generate detail rows whose amount depends on quantity, category and buyer type, with a little noise."""
    rng = random.Random(seed)
    prices = {"kurta": 400, "Set": 900, "Top": 250, "Saree": 1500}
    rows = []
    for _ in range(count):
        category = rng.choice(list(prices))
        quantity = rng.choice([1.0, 1.0, 2.0, 3.0])
        b2b = rng.random() < 0.2
        rows.append(
            {
                "date": date(2023, 9, 1) + timedelta(rng.randrange(270)),
                "category": category,
                "size": rng.choice(["S", "M", "XL", "XS"]),
                "fulfilment": rng.choice(["Amazon", "Merchant"]),
                "quantity": quantity,
                "b2b": b2b,
                "amount": round(
                    prices[category]
                    * quantity
                    * (0.8 if b2b else 1)
                    * rng.uniform(0.9, 1.1),
                    2,
                ),
            }
        )
    return rows


def write_file(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    " padded ",
    'say "hi"',
    '"',
    "a,b",
    "back\\",
    "é",
    "e\u0301",
    "ｚ",
    "🧵",
    "x" * 201,
]
_EDGE_CASE_DATES = [
    None,
    "",
    "02-30-23",
    "2-29-24",
    "2-29-23",
    "01-01-69",
    "12-31-68",
    " 04-05-23",
    "4-5-2023",
    "٤-٥-٢٣",
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    " 5 ",
    "+2",
    ".5",
    "3.",
    "007",
    "2.5E+3",
    "-0",
    "3e9",
    "1,000",
    "NaN",
    "1d",
    "0x1p3",
    ".",
]
_EDGE_CASE_DOUBLES = [None, NAN, 0.0, -0.0, -2.0, 0.0011, 1.5, 12.3456, 2147483648.0]
_EDGE_CASE_STATUSES = [
    None,
    "",
    "shipped",
    "Shipped ",
    "Cancelled",
    "Shipped – Delivered to Buyer",
]
_CONTROL_CHAR_TEXTS = [
    "two\nlines",
    "dos\r\nlines",
    "mac\rline",
    "end\n",
    '"\n"',
    "\ttab",
]


class _RandomDataGenerator(random.Random):
    def mostly(self, default, alternatives: list, share: float = 0.12):
        return self.choice(alternatives) if self.random() < share else default

    def day(self) -> tuple[str | None, datetime]:
        day = date(2023, 11, 1) + timedelta(self.randrange(0, 240, 6))
        date_str = self.choice([f"{day:%m-%d-%y}", f"{day.month}-{day.day}-{day:%y}"])
        received_at = datetime(day.year, day.month, day.day) + timedelta(
            hours=self.choice([0, 5, 71, 72, 900])
        )
        return self.mostly(date_str, _EDGE_CASE_DATES), received_at

    def order_line(self, line_id: int) -> dict:
        order_date, received_at = self.day()
        return {
            "line_id": line_id,
            "order_id": self.mostly(
                self.mostly(f"O{self.randrange(260)}", ["bulk"], 0.3),
                _EDGE_CASE_TEXTS,
                0.05,
            ),
            "order_date": order_date,
            "status": self.mostly(
                self.choice(["Shipped", "Shipped - Delivered to Buyer"]),
                _EDGE_CASE_STATUSES,
            ),
            "fulfilment": self.mostly(
                self.choice(["Amazon", "Merchant"]), _EDGE_CASE_TEXTS
            ),
            "sku": self.mostly(
                self.mostly(f"S{self.randrange(70)}", ["hot"], 0.3), _EDGE_CASE_TEXTS
            ),
            "asin": self.mostly("Z1", _EDGE_CASE_TEXTS),
            "category": self.mostly(
                self.choice(["kurta", "Set", "Saree", "Top"]),
                [*_EDGE_CASE_TEXTS, "Unknown", "Kurta"],
            ),
            "size": self.mostly(
                self.choice(["S", "M", "3XL", "Free", "XS"]), _EDGE_CASE_TEXTS
            ),
            "qty": self.mostly(self.choice([1.0, 1.0, 2.0]), _EDGE_CASE_DOUBLES),
            "amount": self.mostly(
                self.choice([100.0, 250.5, 399.99, 0.1]), _EDGE_CASE_DOUBLES[:-1]
            ),
            "b2b": self.mostly(False, [None, True, True]),
            "promotion_ids": self.mostly(None, _EDGE_CASE_TEXTS),
            "ship_city": self.mostly("Town", _EDGE_CASE_TEXTS),
            "received_at": received_at,
        }

    def invoice_line(self, line_id: int) -> dict:
        invoice_date, received_at = self.day()
        return {
            "line_id": line_id,
            "invoice_date": invoice_date,
            "month_label": self.mostly("Apr-23", _EDGE_CASE_TEXTS),
            "customer": self.mostly(
                self.mostly(f"C{self.randrange(25)}", ["large", None], 0.6),
                _EDGE_CASE_TEXTS,
            ),
            "style": self.mostly("K1", _EDGE_CASE_TEXTS),
            "sku": self.mostly(
                self.choice(["hot", "S1", "export only", None]), _EDGE_CASE_TEXTS
            ),
            "size": self.mostly("M", _EDGE_CASE_TEXTS),
            "pcs": self.mostly(self.choice(["1", "1.00", "-2"]), _EDGE_CASE_NUMBERS),
            "rate": self.mostly("99.50", _EDGE_CASE_NUMBERS),
            "gross_amt": self.mostly(
                self.choice(["99.50", "199", "-50.25"]), _EDGE_CASE_NUMBERS
            ),
            "received_at": received_at,
        }

    def csv_line(self, row: dict, allow_extra_fields: bool) -> dict:
        fields = [self.csv_field(value) for value in list(row.values())[1:-1]]
        malformed_records = [fields[: self.randrange(1, len(fields))], [""], ["  "]]
        if allow_extra_fields:
            malformed_records += [
                [*fields, ""],
                [*fields, "x"],
                [*fields[:-1], "", ""],
                INTERNATIONAL_LAYOUT.header,
            ]
        return {
            "line_id": row["line_id"],
            "csv_line": ",".join(self.mostly(fields, malformed_records)),
        }

    def csv_field(self, value) -> str:
        text = self.choice(["", *NULL_TOKENS]) if value is None else str(value)
        quoted = '"' + text.replace('"', '""') + '"'
        return quoted if "," in text or '"' in text or self.random() < 0.1 else text


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate unordered landing tables with nulls, NaN, ties, duplicates, hot keys and edge-case strings."""
    generator = _RandomDataGenerator(seed)

    def generate_line_ids(count: int) -> list[int]:
        return [
            (number - 50) * 2**31
            for number in generator.sample(range(5 * count), count)
        ]

    orders = [generator.order_line(line_id) for line_id in generate_line_ids(1200)]
    for line in orders:
        line["ship_city"] = generator.mostly(line["ship_city"], _CONTROL_CHAR_TEXTS)
        line["order_date"] = generator.mostly(line["order_date"], ["04-05-23\n"], 0.01)
    invoices = [generator.invoice_line(line_id) for line_id in generate_line_ids(900)]
    for line in invoices:
        line["customer"] = generator.mostly(line["customer"], _CONTROL_CHAR_TEXTS, 0.03)
        line["pcs"] = generator.mostly(line["pcs"], ["1\n", "\t1"], 0.02)
    updates = [
        {
            **generator.order_line(line_id),
            **{key: original[key] for key in ("order_id", "sku")},
        }
        for line_id, original in zip(
            generate_line_ids(240), generator.choices(orders[:150], k=240)
        )
    ]
    return {
        "marketplace_feed": orders,
        "marketplace_updates": updates + updates[:30],
        "international_feed": invoices,
        "marketplace_csv": [
            generator.csv_line(generator.order_line(line_id), False)
            for line_id in generate_line_ids(500)
        ],
        "international_csv": [
            generator.csv_line(generator.invoice_line(line_id), True)
            for line_id in generate_line_ids(700)
        ],
    }


_ARROW_TYPES = {"bigint": "int64", "timestamp_ntz": "timestamp[us]", "boolean": "bool"}


def write_landing(directory: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all landing tables as Parquet. Tables missing from ``tables`` are written empty."""
    for table, schema in landing.SCHEMAS.items():
        fields = [
            (name, _ARROW_TYPES.get(dtype, dtype))
            for name, dtype in map(str.split, schema.split(", "))
        ]
        pq.write_table(
            pa.Table.from_pylist(tables.get(table, []), pa.schema(fields)),
            directory / f"{table}.parquet",
        )
    return str(directory)
