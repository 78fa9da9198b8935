"""Customer master: normalised change feed → SCD type 2 history, type 1 current, type 3 email.

The feed delivers repeated and cosmetic versions (padded or upper-cased values); after
normalisation only real changes of the tracked attributes open a new version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions.dates import ntz_lit
from tierforge.functions.text import collapse_ws
from tierforge.operators.dimensions import row_hash_changes, scd2_versions, scd3_previous
from tierforge.operators.relational import latest_per_key
from tierforge.sources.tables import read_table

TRACKED = ["full_name", "email", "city"]
ORDER = ["updated_at", "email", "city", "full_name"]
def compare_rules() -> dict:
    """Tracked columns compared by another expression: names case-insensitively."""
    return {"full_name": F.lower(F.col("full_name"))}


def normalise_buyers(buyers: DataFrame) -> DataFrame:
    n = buyers.select(
        "customer_id", collapse_ws("full_name").alias("full_name"), F.lower(collapse_ws("email")).alias("email"),
        collapse_ws("city").alias("city"), "signup_date", "updated_at")
    return n.dropDuplicates()


def scd2_frame(buyers: DataFrame) -> DataFrame:
    rows = normalise_buyers(buyers)
    return scd2_versions(rows, "customer_id", TRACKED, "updated_at", [F.col(c) for c in ORDER], compare_rules())


def customer_scd2(spark: SparkSession, root: str) -> DataFrame:
    return scd2_frame(read_table(spark, root, "buyers"))


def current_frame(buyers: DataFrame) -> DataFrame:
    rows = normalise_buyers(buyers)
    return latest_per_key(rows, ["customer_id"], [F.col(c) for c in ORDER]).select(
        "customer_id", "full_name", "email", "city", "signup_date", "updated_at")


def customer_current(spark: SparkSession, root: str) -> DataFrame:
    return current_frame(read_table(spark, root, "buyers"))


def upsert_current(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Type 1 merge keyed by customer_id: the last arrival in history order wins; idempotent."""
    both = stored.unionByName(current_frame(batch))
    return latest_per_key(both, ["customer_id"], [F.col(c) for c in ORDER])


def customer_scd3(spark: SparkSession, root: str) -> DataFrame:
    return scd3_previous(customer_scd2(spark, root), "customer_id", "email")


def customer_changes(spark: SparkSession, root: str, cutoff=dt.datetime(2026, 9, 1)) -> DataFrame:
    buyers = read_table(spark, root, "buyers")
    old = current_frame(buyers.where(F.col("updated_at") < ntz_lit(cutoff)))
    new = current_frame(buyers)
    tracked = [F.lower("full_name").alias("full_name"), F.col("email"), F.col("city")]
    return row_hash_changes(old, new, ["customer_id"], tracked)


# Cross-check SQL (DuckDB) for the type 1 table, used by the tests.
_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"


def _collapse_sql(c: str) -> str:
    return f"nullif(regexp_replace(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g'), '')"


CUSTOMER_CURRENT_SQL = f"""
WITH n AS (SELECT DISTINCT customer_id, {_collapse_sql('full_name')} AS full_name, lower({_collapse_sql('email')}) AS email,
                  {_collapse_sql('city')} AS city, signup_date, updated_at FROM buyers)
SELECT customer_id, full_name, email, city, signup_date, updated_at FROM n
QUALIFY row_number() OVER (PARTITION BY customer_id
                           ORDER BY updated_at DESC, email DESC NULLS LAST, city DESC NULLS LAST, full_name DESC NULLS LAST) = 1
"""
