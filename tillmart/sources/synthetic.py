"""Synthetic data for a retail chain of any size, for demo runs and load tests.

Values are derived from a hash of the seed and the row ID. The data is therefore deterministic
regardless of partitioning, and a task retried after an executor loss produces the same rows.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmart.schemas import TABLE_SCHEMAS

FOUNDING_DATE = date(2020, 1, 1)
FIRST_NAMES = ("Ada", "Bo", "Cleo", "Dev", "Eli", "Fen", "Gus", "Hana", "Ivo", "Juno")
LAST_NAMES = (
    "Alder",
    "Birch",
    "Cedar",
    "Elm",
    "Fir",
    "Hazel",
    "Larch",
    "Maple",
    "Oak",
    "Pine",
)
PAYMENT_MODES = ("cash", "card", "wallet")
MAX_QUANTITY = 10


@dataclass(frozen=True)
class SampleDataGenerator:
    """Generates a chain's input tables. IDs start at 1, and each seller belongs to one store."""

    spark: SparkSession
    customer_count: int = 20
    store_count: int = 3
    sellers_per_store: int = 3
    product_count: int = 8
    seed: int = 1

    def customers(self) -> DataFrame:
        return self._table(
            "dim_customer",
            self.customer_count,
            customer_id=F.col("id"),
            phone_number=F.format_string("555%07d", "id"),
            customer_joining_date=self._day("joined", FOUNDING_DATE, 1000),
            **self._person("customer"),
        )

    def stores(self) -> DataFrame:
        manager = self._person("store")
        return self._table(
            "dim_store",
            self.store_count,
            address=manager["address"],
            store_pincode=manager["pincode"],
            store_manager_name=F.concat_ws(
                " ", manager["first_name"], manager["last_name"]
            ),
            store_opening_date=F.lit(FOUNDING_DATE),
        )

    def sellers(self) -> DataFrame:
        """Generate the sellers for all stores, followed by the single manager they report to."""
        manager_id = self.store_count * self.sellers_per_store + 1
        return self._table(
            "dim_sales_team",
            manager_id,
            manager_id=F.lit(manager_id),
            is_manager=F.when(F.col("id") == manager_id, "Y").otherwise("N"),
            joining_date=F.lit(FOUNDING_DATE),
            **self._person("seller"),
        )

    def products(self) -> DataFrame:
        return self._table(
            "dim_product",
            self.product_count,
            name=_product_name(F.col("id")),
            current_price=self._price(F.col("id")),
            created_date=F.lit(FOUNDING_DATE),
        )

    def sales(self, row_count: int, start_date: date, end_date: date) -> DataFrame:
        """Generate list-price sales uniformly over a date range. Each lands the next midnight."""
        period = f"{start_date} {end_date}"
        seller_index = self._draw(
            f"{period} seller", self.store_count * self.sellers_per_store
        )
        product_id = self._draw(f"{period} product", self.product_count) + 1
        quantity = self._draw(f"{period} quantity", MAX_QUANTITY) + 1
        sales_date = self._day(period, start_date, (end_date - start_date).days + 1)
        return self._table(
            "sales_fact",
            row_count,
            customer_id=self._draw(f"{period} customer", self.customer_count) + 1,
            store_id=F.floor(seller_index / self.sellers_per_store) + 1,
            product_name=_product_name(product_id),
            sales_date=sales_date,
            sales_person_id=seller_index + 1,
            price=self._price(product_id),
            quantity=quantity,
            total_cost=self._price(product_id) * quantity,
            payment_mode=self._pick(f"{period} payment", PAYMENT_MODES),
            landed_at=F.date_add(sales_date, 1),
        )

    def _table(self, table: str, row_count: int, /, **columns: Column) -> DataFrame:
        """Generate sequentially numbered rows in a table's schema. Unspecified columns are null."""
        columns = {"id": F.col("id"), **columns}
        return self.spark.range(1, row_count + 1).select(
            *(
                columns.get(field.name, F.lit(None))
                .cast(field.dataType)
                .alias(field.name)
                for field in StructType.fromDDL(TABLE_SCHEMAS[table])
            )
        )

    def _draw(self, salt: str, bound: int, key: Column | str = "id") -> Column:
        """Return a pseudorandom integer in ``[0, bound)``, independent across salts."""
        return F.pmod(F.xxhash64(F.lit(f"{self.seed} {salt}"), key), bound)

    def _pick(self, salt: str, options: tuple[str, ...]) -> Column:
        return F.get(F.lit(list(options)), self._draw(salt, len(options)).cast("int"))

    def _day(self, salt: str, start_date: date, days: int) -> Column:
        return F.date_add(F.lit(start_date), self._draw(salt, days).cast("int"))

    def _price(self, product_id: Column) -> Column:
        return (self._draw("price", 20_000, product_id) + 100).cast(
            "decimal(8,0)"
        ) / 100

    def _person(self, role: str) -> dict[str, Column]:
        street = self._pick(f"{role} street", LAST_NAMES)
        return {
            "first_name": self._pick(f"{role} first name", FIRST_NAMES),
            "last_name": self._pick(f"{role} last name", LAST_NAMES),
            "address": F.format_string("%d %s Road", "id", street),
            "pincode": F.format_string("%06d", self._draw(f"{role} pincode", 10**6)),
        }


def _product_name(product_id: Column) -> Column:
    return F.format_string("product %d", product_id)
