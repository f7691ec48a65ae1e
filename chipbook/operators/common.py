"""Small shared helpers for joins and keyed choices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension table is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark `df` for broadcast when its row count is proven to be at most `max_rows`.

    Beyond the bound the frame is returned unmarked, so the join falls back
    to a shuffle join (or AQE's own runtime choice).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def null_safe_equal(cols):
    """Column that is true when every `s_<c>` equals `b_<c>`, NULL equal to NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"s_{c}").eqNullSafe(F.col(f"b_{c}"))
    return cond


def keep_if(df: DataFrame, cond) -> DataFrame:
    """Keep the rows where `cond` is true, without re-evaluating what it depends on.

    A plain filter on a computed column is pushed below the projection that
    computes it, and the whole computation (here: a page parse) is then
    inlined into the filter and evaluated again. Filtering on a generated
    column cannot be pushed below its generator, so the condition is
    evaluated once, in place.
    """
    keep = F.explode_outer(F.when(cond, F.array(F.lit(True)))).alias("_keep")
    return df.select("*", keep).where(F.col("_keep")).drop("_keep")


def explode_array(df: DataFrame, arr, pos_name: str, val_name: str, *keep) -> DataFrame:
    """One row per element of a computed array, with its position.

    A plain explode makes the optimizer infer `size(arr) > 0` and push that
    filter, with the whole computation of `arr`, below the projection that
    computes it. The outer form infers nothing, and the filter on the
    generated position stays above the generator.
    """
    out = df.select(*keep, F.posexplode_outer(arr).alias(pos_name, val_name))
    return out.where(F.col(pos_name).isNotNull()).withColumn(pos_name,
                                                             F.col(pos_name).cast("int"))
