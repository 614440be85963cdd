"""Test data builders. All names, addresses and phone numbers are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmart.schemas import MANDATORY_COLUMNS, TABLE_SCHEMAS

HEADER = ",".join(MANDATORY_COLUMNS)
DEFAULT_ARRIVAL_TIME = datetime(2025, 5, 1)
UNKNOWN_ID = 999

DIMENSIONS = {
    "dim_customer": [
        (1, "Walk", "In", "Counter", "000001", "0000000000", date(2024, 1, 1)),
        (
            2,
            "Ana",
            "Reed",
            '1 "Mill" Lane,\nEast',
            "000002",
            "555-0102",
            date(2024, 12, 31),
        ),
        (3, " ANA ", "reed", '1 "mill" lane,\neast', None, None, date(2025, 2, 10)),
        (4, "Zoë", None, None, "000004", "(555) 0102", None),
        (5, "", "Юг", "a" * 201, "000005", "none", date(2025, 1, 15)),
        (6, "Never", "Buys", "6 Elm Row", "000006", "0000000000", date(2025, 4, 1)),
        (2**40, "n" * 50, "m" * 50, "7 Oak Row", "000007", "5" * 21, date(2024, 1, 20)),
    ],
    "dim_store": [
        (1, "North Parade", "100001", "Kim Vale", date(2023, 1, 1), "fine"),
        (2, "South Quay", None, "Kim Vale", date(2025, 1, 20), None),
        (3, None, "100003", None, None, ""),
        (4, "Not Yet", "100004", "Lee Marsh", date(2026, 1, 1), None),
    ],
    "dim_sales_team": [
        (1, "Sam", "Head", 1, "Y", "1 Hill", "200001", date(2020, 1, 1)),
        (2, " Jo, Jr", 'O"Hare\n', 1, "n", "2 Hill", "200002", date(2025, 2, 1)),
        (3, None, "Stone", 2, None, None, None, None),
        (4, "Ring", "One", 5, "N", "4 Hill", "200004", date(2021, 1, 1)),
        (5, "Ring", "Two", 4, "Y", "5 Hill", "200005", date(2021, 1, 1)),
        (6, None, None, None, "N", "6 Hill", "200006", date(2021, 1, 1)),
        (7, "", None, UNKNOWN_ID, "N", "7 Hill", "200007", date(2021, 1, 1)),
    ],
    "dim_product": [
        (
            1,
            "tea",
            Decimal("10.00"),
            Decimal("9.00"),
            DEFAULT_ARRIVAL_TIME,
            datetime(2025, 2, 1, 15),
            None,
        ),
        (
            2,
            "tea",
            Decimal("99.00"),
            None,
            DEFAULT_ARRIVAL_TIME,
            None,
            date(2000, 1, 1),
        ),
        (3, 'jam, "red"', Decimal("2.50"), None, None, None, date(2025, 1, 31)),
        (
            4,
            "чай",
            None,
            Decimal("4.00"),
            DEFAULT_ARRIVAL_TIME,
            datetime(2025, 1, 10),
            None,
        ),
        (5, None, Decimal("1.00"), None, DEFAULT_ARRIVAL_TIME, None, None),
        (6, "never sold", Decimal("1.00"), None, DEFAULT_ARRIVAL_TIME, None, None),
    ],
}


def make_sale(
    total: str | None = "10.00",
    *,
    customer: int | None = 1,
    store: int | None = 1,
    seller: int | None = 1,
    day: str | None = "2025-02-10",
    landed: str | None = None,
    product: str | None = "tea",
    price: str | None = "10.00",
    quantity: int | None = 1,
    mode: str | None = "cash",
) -> tuple:
    """Build a ``sales_fact`` row."""
    return (
        customer,
        store,
        product,
        day and date.fromisoformat(day),
        seller,
        price and Decimal(price),
        quantity,
        total and Decimal(total),
        mode,
        landed and datetime.fromisoformat(landed),
    )


def make_csv_line(
    total: str = "10.00",
    *,
    customer: int | str = 1,
    store: int | str = 1,
    seller: int | str = 1,
) -> str:
    """Build a CSV data line matching the columns in `HEADER`."""
    return f"{customer},{store},tea,2025-04-10,{seller},10.00,1,{total}"


def make_ledger_entry(
    entry_id: int, file_name: str | None, status: str | None
) -> tuple:
    """Build a ``staging_ledger`` row."""
    created_at = DEFAULT_ARRIVAL_TIME - timedelta(hours=entry_id)
    return (
        entry_id,
        file_name,
        file_name,
        created_at,
        DEFAULT_ARRIVAL_TIME if status == "I" else None,
        status,
    )


def make_arrow_table(schema: str, data: Iterable[Sequence]) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in data]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def frame(spark: SparkSession, schema: str, data: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or an input table name."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, data), schema)


def write_tables(
    tables_dir: Path,
    sales: Iterable[tuple] = (),
    files: Mapping[str, Sequence[str]] | None = None,
    ledger: Iterable[tuple] = (),
    **table_overrides: Iterable[tuple],
) -> str:
    """Write all input tables as Parquet. ``files`` maps paths, in arrival order, to their lines."""
    files = files or {}
    data_by_table = {
        **DIMENSIONS,
        "sales_fact": sales,
        "staging_ledger": ledger,
        "landing_files": [
            (
                path,
                sum(len(line.encode()) + 1 for line in lines),
                DEFAULT_ARRIVAL_TIME + timedelta(hours=i),
            )
            for i, (path, lines) in enumerate(files.items())
        ],
        "landing_lines": [
            (path, line_number, line)
            for path, lines in files.items()
            for line_number, line in reversed(list(enumerate(lines, 1)))
        ],
        **table_overrides,
    }
    for name, data in data_by_table.items():
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], data), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


def write_text_files(directory: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write text files to disk. ``files`` maps relative paths to their lines."""
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all or selected columns as sorted tuples, nulls first. Decimals and dates become strings."""
    records = [
        tuple(
            str(value) if isinstance(value, Decimal | date) else value for value in row
        )
        for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def get_parquet_mtimes(directory: str) -> dict[str, int]:
    """Return the mtime of every Parquet file under a directory, keyed by relative path."""
    paths = Path(directory).rglob("*.parquet")
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in paths}


def get_visible_parquet_mtimes(directory: str) -> dict[str, int]:
    """Return `get_parquet_mtimes` without the underscore-prefixed paths that readers ignore."""
    return {
        path: mtime
        for path, mtime in get_parquet_mtimes(directory).items()
        if "/_" not in f"/{path}"
    }
