"""Jobs over product update events and the student table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.latest import latest_per_key
from rivulet.operators.sequence import ordered_scan
from rivulet.operators.sift import Sifted, sift
from rivulet.operators.windows import count_windows
from rivulet.session import new_output_dir, read_table
from rivulet.streaming.ingest import ingest_table

PRODUCT_COLUMNS = ["id", "category_id", "code", "shop_id", "shop_name", "brand_id", "brand_name",
                   "name", "image_url", "status", "type", "tags", "price", "update_ms"]
# Tie order between updates of one product with equal update time.
CATALOG_ORDER = ["update_ms", "price", "code", "name", "category_id", "shop_id", "shop_name",
                 "brand_id", "brand_name", "image_url", "status", "type", "tags"]
# Width of the target table's text columns.
STUDENT_TEXT_WIDTH = 25


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def latest_prices(df: DataFrame) -> DataFrame:
    """Latest price per product id as fields of the key-value hash ``product``."""
    latest = latest_per_key(df, ["id"], ["update_ms", "price"], ["id", "price"])
    return latest.select(F.lit("product").alias("hash_key"), F.col("id").cast("string").alias("field"),
                         F.col("price").cast("string").alias("value"))


def product_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_prices(products(spark, data_dir))


PRODUCT_LATEST_PRICE_SQL = """
SELECT 'product' AS hash_key, CAST(id AS VARCHAR) AS field, CAST(arg_max(price, (update_ms, price)) AS VARCHAR) AS value
FROM products GROUP BY id
"""


def merge_catalog(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``catalog``: per id the latest full record wins.

    Associative, commutative and idempotent, so batches may be merged in any
    number, order or repetition with the same result.
    """
    both = catalog.select(*PRODUCT_COLUMNS).unionByName(updates.select(*PRODUCT_COLUMNS))
    return latest_per_key(both, ["id"], CATALOG_ORDER, PRODUCT_COLUMNS)


def product_catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current catalog after merging every product update."""
    updates = products(spark, data_dir)
    return merge_catalog(updates.limit(0), updates)


def count_window_int_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean of each full pair of consecutive price updates per product."""
    windows = count_windows(products(spark, data_dir), ["id"], ["update_ms", "price"], "price", 2)
    return windows.select("id", "window_no", F.expr("total div 2").alias("avg_price"))


COUNT_WINDOW_INT_AVG_SQL = """
WITH n AS (SELECT id, price, (row_number() OVER (PARTITION BY id ORDER BY update_ms, price) - 1) // 2 + 1 AS window_no
           FROM products)
SELECT id, window_no, CAST(trunc(sum(price) / 2) AS BIGINT) AS avg_price FROM n GROUP BY id, window_no HAVING count(*) = 2
"""


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per update that changes a product's price."""
    scanned = ordered_scan(products(spark, data_dir), ["id"], ["update_ms", "price"],
                           lags={"prev_price": "price"})
    changed = scanned.where(F.col("prev_price").isNull() | (F.col("prev_price") != F.col("price")))
    return changed.select("id", "update_ms", "prev_price", "price")


PRODUCT_PRICE_CHANGES_SQL = """
SELECT id, update_ms, prev_price, price FROM (
  SELECT id, update_ms, price, lag(price) OVER (PARTITION BY id ORDER BY update_ms, price) AS prev_price,
         row_number() OVER (PARTITION BY id ORDER BY update_ms, price) AS rn FROM products)
WHERE rn = 1 OR prev_price <> price
"""


def students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "students")


def sift_students(source: DataFrame) -> Sifted:
    """Rows to insert into the target student table, and those that do not fit it.

    A null age reads as 0; rows whose name or password exceed the target's
    text width are rejected.
    """
    shaped = source.select("id", "name", "password", F.coalesce(F.col("age"), F.lit(0)).alias("age"))
    fits = F.greatest(F.lit(0), F.length("name"), F.length("password")) <= STUDENT_TEXT_WIDTH
    return sift(shaped, fits, shaped.columns, shaped.columns)


def student_table_copy(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The student rows inserted into the target table; those that do not fit are stored as rejects in the same pass."""
    return ingest_table(spark, data_dir, "students", sift_students, work_dir or new_output_dir(spark, "students")).rows


STUDENT_TABLE_COPY_SQL = """
SELECT id, name, password, coalesce(age, 0) AS age FROM students
WHERE coalesce(length(name) <= 25, true) AND coalesce(length(password) <= 25, true)
"""


def filter_prefix_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products named with a capital-F prefix unioned (as a bag) with all students."""
    left = products(spark, data_dir).select("id", "name").where(F.col("name").like("F%"))
    right = students(spark, data_dir).select("id", "name")
    return left.unionByName(right)


FILTER_PREFIX_UNION_SQL = """
SELECT id, name FROM products WHERE name LIKE 'F%'
UNION ALL SELECT id, name FROM students
"""
