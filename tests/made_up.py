"""Test tables and data generators. All rows, including the deliberately corrupted text, are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from depotlens.sources.schemas import INDICATORS, SCHEMAS

ARROW_SCHEMAS = {name: to_arrow_schema(schema) for name, schema in SCHEMAS.items()} | {
    "export_lines": pa.schema(
        {
            "file_id": pa.int64(),
            "line_no": pa.int64(),
            "dataset": pa.string(),
            "line_text": pa.string(),
        }
    )
}


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows as one Parquet file; short rows are padded with nulls."""
    schema = ARROW_SCHEMAS[table_name]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=False)) for row in rows], schema
        ),
        path,
    )


def write_export(folder: Path, **tables: list[tuple]) -> str:
    """Write all raw tables to a folder. Omitted tables are written empty."""
    for name in ARROW_SCHEMAS:
        write_table(folder / f"raw_{name}.parquet", name, tables.get(name, []))
    return str(folder)


def order(
    order_id,
    customer_id,
    purchased_at,
    delivered_at=None,
    status="delivered",
    estimated_delivery=None,
) -> tuple:
    return (
        order_id,
        customer_id,
        status,
        purchased_at,
        None,
        None,
        delivered_at,
        estimated_delivery,
    )


def make_indicator_row(date: str, **values: float | None) -> tuple:
    return date, *(values.get(name) for name in INDICATORS)


def make_export_lines(file_id: int, dataset: str, *lines: str | None) -> list[tuple]:
    return [
        (file_id, line_no, dataset, line) for line_no, line in enumerate(lines, start=1)
    ]


EXAMPLE_TABLES = {
    "orders": [
        order("o1", "c1", "2018-01-01 23:00:00", "2018-01-03 01:00:00"),
        order("o2", "c2", "2018-02-01 10:00:00", "2018-02-03 10:00:00"),
        order("o3", "c3", "2018-02-10 10:00:00", "2018-02-13 12:00:00"),
        order("o4", "c4", "2018-03-01 08:00:00", "2018-03-11 09:00:00"),
        order("o5", "c1", "2018-03-05 08:00:00"),
        order("o6", "c2", "2018-03-06 08:00:00", "junk"),
        order("o6", "c2", "2018-03-06 08:00:00", "junk"),
        order("o7", "c3", "2018-03-07 08:00:00", status="canceled"),
    ],
    "customers": [
        ("c1", 100, "a", "SP"),
        ("c2", 100, "a", "SP"),
        ("c3", 200, "b", "RJ"),
        ("c4", 999, "c", "RJ"),
    ],
    "geolocation": [
        (100, "-23.5", "-46.5", "a", "SE"),
        (100, "-23", "-46", "a", "SE"),
        (200, "-22", "-43", "b", "SE"),
        (200, "x", "-43", "b", "SE"),
    ],
    "order_items": [
        ("o1", 1, "pA"),
        ("o2", 1, "pA"),
        *[("o3", line, "pB") for line in (1, 2, 3)],
        ("o7", 1, "pC"),
    ],
    "products": [("pA",), ("pC",)],
    "economic_indicators": [
        make_indicator_row("01/01/2018", econ_act=1, inflation=3, interest_rate=7),
        make_indicator_row(
            "01/02/2018", econ_act=2, peo_debt=4, inflation=2, interest_rate=7
        ),
        make_indicator_row(
            "01/03/2018", econ_act=3, peo_debt=6, inflation=1, interest_rate=7
        ),
    ],
}

EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "soon",
        "N/A",
        "2019-01-05",
        "05/01/2019 10:00",
        "2019-01-05T10:00:00",
        "2019-1-5 10:00:00",
    ),
    *(
        " 2019-01-05 10:00:00",
        "2019-01-05 10:00:00\n",
        "2019-01-05 10:00:00.5",
        "２０１９-01-05 10:00:00",
    ),
    *(
        "2019-02-29 10:00:00",
        "2019-01-05 24:00:00",
        "2019-01-05 23:59:60",
        "0000-01-01 00:00:00",
    ),
    *(
        "2018-11-04 00:30:00",
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "9999-12-31 23:59:59",
    ),
    "2023-11-24 09:00:00",
]
INVALID_COORDINATES = [
    None,
    "",
    "north",
    "NaN",
    "inf",
    "-Infinity",
    "1e999",
    "-23,5",
    "-23.5°",
    "1d",
    "0x1p3",
    "--",
    ".",
]
EDGE_CASE_TEXTS = [
    "",
    "N/A",
    " padded ",
    '"quote", comma',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    "📦",
    "é",
    "e\u0301",
]
EDGE_CASE_NUMBERS = [None, 0.0, math.nan, math.inf, -math.inf]
STATES = ["VK", "TQ", "KZ", "JV", "DW", "vk", "VK ", "", "Ａ", "😀"]


def generate_dirty_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all eight tables with nulls in every column, duplicate rows and IDs, and orphaned foreign keys."""
    generator = _DirtyDataGenerator(seed)
    base_tables = {
        "orders": [generator.order(order_number) for order_number in range(420)],
        "customers": [generator.address("c", 150) for _ in range(260)],
        "order_items": [generator.item() for _ in range(520)],
        "products": [generator.product() for _ in range(36)],
        "sellers": [generator.address("s", 15) for _ in range(24)],
        "geolocation": [generator.position() for _ in range(700)],
    }
    tables = {name: generator.soiled(rows) for name, rows in base_tables.items()}
    tables["geolocation"] += [
        (900, "-5.1", "-40.3", "lone", "one place"),
        (901, "+1.", ".5e1", "lone", "no ids"),
    ]
    tables["customers"] += [
        ("c0", 900, "lone", "VK"),
        ("c1", 900, "lone", None),
        (None, 901, "lone", "ghost"),
    ]
    return tables | {
        "economic_indicators": generator.indicators(),
        "export_lines": generator.export_lines(),
    }


class _DirtyDataGenerator(random.Random):
    def key(self, n_keys: int) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(n_keys)

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.1):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def soiled(self, rows: list[tuple]) -> list[tuple]:
        rows = [
            tuple(self.mostly(value, [None], 0.03) for value in row) for row in rows
        ]
        rows += [*self.choices(rows, k=len(rows) // 8), *[rows[0]] * 20, (), ()]
        self.shuffle(rows)
        return rows

    def order(self, order_number: int) -> tuple:
        purchased_at = datetime(2018, 9, 1) + timedelta(
            days=400 * math.sqrt(self.random())
        )
        offsets = (0, 0.1, 2, self.uniform(-1, 30), 20)
        timestamps = [
            self.mostly(
                f"{purchased_at + timedelta(days=days):%Y-%m-%d %H:%M:%S}",
                EDGE_CASE_TIMESTAMPS,
            )
            for days in offsets
        ]
        status = self.mostly(
            "delivered", ["Delivered", "delivered ", "shipped", "", None], 0.2
        )
        return (
            self.mostly(f"o{order_number}", ["o0", "o0", "o0", "o1", ""], 0.5),
            f"c{self.key(170)}",
            status,
            *timestamps,
        )

    def address(self, prefix: str, n_keys: int) -> tuple:
        city = self.mostly("town", EDGE_CASE_TEXTS, 0.3)
        state = STATES[self.key(len(STATES))]
        return f"{prefix}{self.key(n_keys)}", self.key(45), city, state

    def item(self) -> tuple:
        price = self.mostly(self.randrange(100, 9000) / 100, EDGE_CASE_NUMBERS)
        return (
            f"o{self.key(450)}",
            self.randrange(1, 4),
            f"p{self.key(30)}",
            f"s{self.key(18)}",
            price,
            1.5,
        )

    def product(self) -> tuple:
        sizes = [
            self.mostly(float(self.randrange(1, 3)), EDGE_CASE_NUMBERS)
            for _ in range(4)
        ]
        return (
            f"p{self.key(26)}",
            self.choice(["toys", "Toys", "tools", ""]),
            self.choice(EDGE_CASE_TEXTS),
            *sizes,
        )

    def position(self) -> tuple:
        zip_code = self.key(40)
        state_index = self.mostly(zip_code % 8, range(len(STATES)), 0.03)
        centroid = (-30 + 3 * (zip_code % 8), -60 + zip_code / 3)
        number_format = self.mostly("{:.6f}", [" {:.6f}\t", "{:.7e}"])
        latitude, longitude = (
            self.mostly(
                number_format.format(self.gauss(mean, 0.3)), INVALID_COORDINATES, 0.05
            )
            for mean in centroid
        )
        return (
            zip_code,
            latitude,
            longitude,
            self.mostly("town", EDGE_CASE_TEXTS),
            STATES[state_index],
        )

    def indicators(self) -> list[tuple]:
        months = [
            f"01/{month:02}/{year}" for year in (2018, 2019) for month in range(1, 13)
        ]
        dates = [
            *(date for date in months if date != "01/02/2019"),
            "15/02/2019",
            "1/2/2019",
            "unknown",
        ]
        rows = []
        for date in dates:
            values = {
                name: self.mostly(round(self.gauss(5, 2), 2), EDGE_CASE_NUMBERS, 0.12)
                for name in INDICATORS
            }
            values |= {
                "int_inv_pos": 0.1,
                "usd_brl": None,
                "peo_debt": (values["econ_act"] or 0) + self.random(),
            }
            if date == "01/05/2019":
                values |= {
                    "econ_act": None,
                    "inflation": math.nan,
                    "interest_rate": None,
                }
            if date.endswith("2018"):
                values["credit_cost"] = None
            rows.append(make_indicator_row(date, **values))
        return rows

    def export_lines(self) -> list[tuple]:
        order_columns = SCHEMAS["orders"].names
        layouts = [
            ("orders", order_columns),
            ("orders", ["note", *reversed(order_columns), "order_id"]),
            ("orders", [name for name in order_columns if name != "order_status"]),
            ("orders", ["order_id", " order_status", "NA", ""]),
            ("customers", SCHEMAS["customers"].names),
            ("customers", ["billing_zip", "customer_id", "customer_zip_code_prefix"]),
            (
                "customers",
                ["customer_id", "ship_zip", "billing_zip", "count", "ratio", "gap"],
            ),
            ("customers", ["customer_id", "ZIP"]),
            (
                "geolocation",
                ["zip_code", "geolocation_lat", "geolocation_lng", "geolocation_state"],
            ),
        ]
        lines = []
        for file_id, (dataset, columns) in enumerate(layouts):
            records = [self.record(columns) for _ in range(160 if file_id == 0 else 40)]
            lines += make_export_lines(file_id, dataset, self.joined(columns), *records)
        lines += make_export_lines(
            20, "orders", '"order_id,order_status', "o1,delivered", ""
        )
        lines += make_export_lines(21, "orders", "order_id,order_status")
        lines += make_export_lines(
            22, "orders", None, "o2,delivered"
        ) + make_export_lines(23, "customers", "", "c1,7")
        lines += make_export_lines(24, "orders", "order_id", "o3")[1:]
        lines += make_export_lines(
            25, "other", "whole,long,padded", "+1,1234567890123456789, 1", '"-2",1,2'
        )
        self.shuffle(lines)
        return lines

    def record(self, columns: list[str]) -> str | None:
        values = dict(
            zip(SCHEMAS["orders"].names, self.order(self.randrange(600)), strict=True)
        )
        values |= dict(zip(SCHEMAS["geolocation"].names, self.position(), strict=True))
        values |= {
            "count": self.randrange(9),
            "ratio": self.choice(["1.", "-.5", "2E-3"]),
            "gap": "None",
        }
        zip_codes = ["12", "0012", "12.0", "12.5", "-12", " 12", "1" * 19, "NULL"]
        fields = [
            values.get(
                name, self.choice(zip_codes) if "zip" in name else 'say "hi", \\'
            )
            for name in columns
        ]
        line = self.joined(
            [self.mostly(field, ["NA", "null", ""], 0.05) for field in fields]
        )
        malformed = [line + ",", line + '"', 'x"y', '"x"y']
        sparse = [None, "", " ", self.joined(fields[:1]), "," * (len(columns) - 1)]
        return self.mostly(line, malformed + sparse, 0.25)

    def joined(self, fields: list) -> str:
        texts = [
            "" if field is None else str(field).replace("\n", "") for field in fields
        ]
        needs_quotes = [
            '"' in text or "," in text or self.random() < 0.1 for text in texts
        ]
        return ",".join(
            '"' + text.replace('"', '""') + '"' if quoted else text
            for text, quoted in zip(texts, needs_quotes, strict=True)
        )
