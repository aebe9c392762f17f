"""Data-quality profiles of a table: NULL summary, column audit and the
correlation of missingness. Each is one scan with partial aggregation."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stack(pairs, names) -> str:
    """SQL `stack` expression over (name_literal, value_expr) pairs."""
    body = ", ".join(f"'{n}', {v}" for n, v in pairs)
    return f"stack({len(pairs)}, {body}) as ({', '.join(names)})"


def null_summary(df: DataFrame, bad: float = 20.0, warn: float = 5.0) -> DataFrame:
    """Per column: row count, NULL count, NULL share in % and a grade
    ('bad' above `bad` %, 'warn' above `warn` %, else 'good')."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    long = agg.selectExpr("n_rows", _stack([(c, f"n{i}") for i, c in enumerate(cols)],
                                           ("column_name", "n_null")))
    pct = F.try_divide(100.0 * F.col("n_null"), F.col("n_rows"))
    return long.select(
        "column_name", F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"),
        pct.alias("pct_null"),
        F.when(pct > bad, "bad").when(pct > warn, "warn").otherwise("good").alias("grade"))


def column_audit(df: DataFrame) -> DataFrame:
    """Per column: Spark type, NULL count and % (2 dp), distinct non-NULL count
    and the most frequent non-NULL value as text (ties: smallest text).

    All columns are unpivoted to (column, value) and counted in one
    aggregation; the per-column figures are a second, much smaller one.
    """
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    long = df.selectExpr(_stack([(c, f"CAST(`{c}` AS STRING)") for c in cols],
                                ("column_name", "value")))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = counts.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"),
        F.count("value").alias("n_distinct"),
        # ties go to the smallest text; a NULL order leaves the NULLs out
        F.min_by("value", F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("value")))).alias("top_value"),
    )
    type_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))])
    return (per_col
            .select("column_name", type_map[F.col("column_name")].alias("data_type"),
                    F.col("missing").cast("bigint"),
                    F.round(100.0 * F.col("missing") / F.col("rows"), 2).alias("missing_pct"),
                    F.col("n_distinct").cast("bigint"), "top_value"))


def nullity_correlation(df: DataFrame) -> DataFrame:
    """Pearson correlation between the is-NULL indicators of every pair of
    columns (col_a < col_b by name). Columns never or always NULL are left out.

    For 0/1 indicators the correlation follows from the counts n, sum(a),
    sum(b) and sum(a*b), so one aggregation over the table gives all pairs.
    """
    cols = sorted(df.columns)
    ind = {c: F.col(f"`{c}`").isNull().cast("long") for c in cols}
    pairs = list(combinations(range(len(cols)), 2))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(ind[c]).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(ind[cols[i]] * ind[cols[j]]).alias(f"p{i}_{j}") for i, j in pairs]
    row = df.agg(*aggs)
    stack = ", ".join(f"'{cols[i]}', '{cols[j]}', CAST(s{i} AS DOUBLE), CAST(s{j} AS DOUBLE), "
                      f"CAST(p{i}_{j} AS DOUBLE)" for i, j in pairs)
    long = row.selectExpr("CAST(n AS DOUBLE) AS n",
                          f"stack({len(pairs)}, {stack}) as (col_a, col_b, sa, sb, sab)")
    n, sa, sb, sab = F.col("n"), F.col("sa"), F.col("sb"), F.col("sab")
    varying = (sa > 0) & (sa < n) & (sb > 0) & (sb < n)
    r = (n * sab - sa * sb) / F.sqrt((n * sa - sa * sa) * (n * sb - sb * sb))
    return long.where(varying).select("col_a", "col_b", r.alias("r"))
