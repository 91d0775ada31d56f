"""A click log that can be shared: users under pseudonyms, rare keywords and urls blanked.

Pseudonyms are HMAC-SHA-256 of the user id, computed by built-in expressions.  The secret
reaches the tasks as a one-row table read by subqueries, never as a literal, so neither plans
nor logs nor the written table hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.predicates import non_empty
from clicklens.session import ScratchTables

_BLOCK = 64  # bytes of a SHA-256 block, to which HMAC pads its key


def pseudonym(df: DataFrame, col: str, secret: bytes) -> Column:
    """64 hex digits that only someone with the secret can work out; NULL for a NULL or empty value."""
    if len(secret) > _BLOCK:
        raise ValueError(f"a secret has {_BLOCK} bytes at most")
    key = secret.ljust(_BLOCK, b"\0")
    pads = df.sparkSession.createDataFrame([(bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key))],
                                           "inner binary, outer binary")
    inner, outer = pads.select("inner").scalar(), pads.select("outer").scalar()
    digest = F.sha2(F.concat(inner, F.col(col).cast("binary")), 256)
    return F.when(non_empty(col), F.sha2(F.concat(outer, F.unhex(digest)), 256))


def _used_by(log: DataFrame, col: str, min_users: int) -> DataFrame:
    """Values of ``col`` that at least ``min_users`` different users have."""
    pairs = log.where(non_empty("uid") & non_empty(col)).select(col, "uid").distinct()
    return pairs.groupBy(col).agg(F.count(F.lit(1)).alias("_users")).where(F.col("_users") >= F.lit(min_users))


def anonymized_click_log(log: DataFrame, secret: bytes, min_users: int = 5) -> DataFrame:
    """Every click with its user's pseudonym; keywords and urls of fewer than ``min_users`` users are NULL.

    Empty keywords and urls stay empty.  Common values are written first, so that the joins
    with them can split a very common one.
    """
    scratch = ScratchTables(log.sparkSession, "anonymized")
    rows = log.select(pseudonym(log, "uid", secret).alias("user"), "access_time", "keyword", "rank", "click_order", "url")
    for col in ("keyword", "url"):
        common, _ = scratch.write(_used_by(log, col, min_users).select(col, F.lit(True).alias("_common")), col)
        rows = (rows.join(common, col, "left")
                .withColumn(col, F.when(F.col("_common") | (F.col(col) == F.lit("")), F.col(col))).drop("_common"))
    return rows.select("user", "access_time", "keyword", "rank", "click_order", "url")


#: All columns but the pseudonyms, which SQL can't restate.
SHARED_COLUMNS_SQL = """
WITH k AS (SELECT keyword FROM search_log WHERE uid <> '' GROUP BY keyword HAVING count(DISTINCT uid) >= 5),
u AS (SELECT url FROM search_log WHERE uid <> '' GROUP BY url HAVING count(DISTINCT uid) >= 5)
SELECT access_time, CASE WHEN keyword = '' OR keyword IN (SELECT keyword FROM k WHERE keyword IS NOT NULL) THEN keyword END AS keyword,
       rank, click_order, CASE WHEN url = '' OR url IN (SELECT url FROM u WHERE url IS NOT NULL) THEN url END AS url
FROM search_log
"""
