"""Property test that sales round-trip through CSV regardless of file split and column order."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillmart.operators import conform, manifest
from tillmart.schemas import MANDATORY_COLUMNS
from tillmart.sources.tables import TableReader

IDS = st.none() | st.integers(-(2**63), 2**63 - 1)
AMOUNTS = st.none() | st.decimals(
    "-9999999999999999.99", "9999999999999999.99", places=2
)
CHARACTERS = st.sampled_from(' ,"\\') | st.characters(
    codec="utf-8", exclude_characters="\r\n"
)
TEXTS = st.none() | st.text(CHARACTERS, min_size=1)
SALES = st.fixed_dictionaries(
    {
        "customer_id": IDS,
        "store_id": IDS,
        "product_name": TEXTS,
        "sales_date": st.none() | st.dates(),
        "sales_person_id": IDS,
        "price": AMOUNTS,
        "quantity": st.none() | st.integers(-(2**31), 2**31 - 1),
        "total_cost": AMOUNTS,
        "note": TEXTS,
    }
)
FILES = st.tuples(
    st.permutations([*MANDATORY_COLUMNS, "note"]),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.lists(SALES, min_size=3, max_size=8),
)


def to_csv_lines(columns: list[str], quoting: int, sales: list[dict]) -> list[str]:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, quoting=quoting, lineterminator="\n")
    writer.writeheader()
    writer.writerows(sales)
    return buffer.getvalue().split("\n")


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(files=st.lists(FILES, min_size=3, max_size=4))
def test_sales_round_trip_through_any_csv_layout(spark, tables, files):
    landing_files = {f"{i}.csv": to_csv_lines(*file) for i, file in enumerate(files)}
    source = TableReader(spark, tables(files=landing_files))
    parsed_df = conform.parse_lines(
        manifest.classify_files(source.listing, source.lines), source.lines
    )
    parsed_rows = parsed_df.withColumnRenamed("additional_columns", "note").collect()

    assert {row.reason for row in parsed_rows} == {None}
    sorted_rows = sorted(parsed_rows, key=lambda row: (row.file_path, row.line_no))
    expected = [
        {**sale, "note": sale["note"] or ""} for *_, sales in files for sale in sales
    ]
    assert [
        {name: row[name] for name in expected[0]} for row in sorted_rows
    ] == expected
