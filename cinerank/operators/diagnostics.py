"""Diagnostics of the sparse feature matrices.

Every measure is defined on the dense matrix: unlisted cells are 0 and all-zero rows
count. They are computed from sufficient statistics of the listed cells (counts,
sums, sums of squares and products, minimum and maximum) plus the number of indexed
rows per side, so the dense matrix is never materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.features import FEATURE_CTES, feature_cells, packed_cells

def side_of_kind():
    """Users form the 'user' side of the feature matrices, movies the 'item' side."""
    return F.when(F.col("kind") == "user", "user").otherwise("item")


def indexed_rows(index: DataFrame) -> DataFrame:
    """(side, row_idx) of every indexed id; users form the 'user' side, movies the 'item' side."""
    return index.select(side_of_kind().alias("side"), F.col("idx").alias("row_idx"))


def side_sizes(index: DataFrame) -> DataFrame:
    return indexed_rows(index).groupBy("side").agg(F.count(F.lit(1)).alias("rows"))


def feature_density(matrices: DataFrame, vocabulary: DataFrame, index: DataFrame) -> DataFrame:
    """Per side: indexed rows, vocabulary columns, listed cells and their share of all cells."""
    cols = vocabulary.groupBy("side").agg(F.count(F.lit(1)).cast("int").alias("cols"))
    nnz = matrices.groupBy("side").agg(F.count(F.lit(1)).alias("nonzeros"))
    out = side_sizes(index).join(cols, "side", "full").join(nnz, "side", "left")
    return out.select(
        "side",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("cols", F.lit(0)).cast("int").alias("cols"),
        F.coalesce("nonzeros", F.lit(0)).cast("bigint").alias("nonzeros"),
        F.try_divide(F.coalesce("nonzeros", F.lit(0)).cast("double"), F.col("rows") * F.col("cols")).alias("density"),
    )


def feature_preview(matrices: DataFrame, vocabulary: DataFrame, index: DataFrame, rows: int = 5) -> DataFrame:
    """The first ``rows`` rows of each side in dense form: every vocabulary column, 0 where unlisted."""
    first = indexed_rows(index).where(F.col("row_idx") < rows)
    grid = first.join(vocabulary, "side")  # at most ``rows`` x vocabulary per side
    cells = matrices.where(F.col("row_idx") < rows)
    return grid.join(cells, ["side", "row_idx", "feature_idx"], "left").select(
        "side", "row_idx", "feature_idx", "feature", F.coalesce("value", F.lit(0.0)).cast("float").alias("value")
    )


def distinct_feature_rows(matrices: DataFrame, index: DataFrame) -> DataFrame:
    """Number of different dense row vectors per side (float values; an all-zero row counts once)."""
    packed = packed_cells(matrices)
    different = packed.select("side", "f", "v").distinct().groupBy("side").agg(F.count(F.lit(1)).alias("n"))
    empty = indexed_rows(index).join(packed.select("side", "row_idx"), ["side", "row_idx"], "left_anti").select("side", F.lit(1).cast("long").alias("n")).distinct()
    return different.unionByName(empty).groupBy("side").agg(F.sum("n").alias("distinct"))


def _column_moments(matrices: DataFrame, index: DataFrame, columns: DataFrame) -> DataFrame:
    """Per selected (side, feature_idx): n, listed count, sum, sum of squares, min and max of listed cells."""
    listed = matrices.join(columns.select("side", "feature_idx"), ["side", "feature_idx"]).groupBy("side", "feature_idx").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum(F.col("value").cast("double")).alias("s"),
        F.sum(F.col("value").cast("double") * F.col("value").cast("double")).alias("ss"),
        F.min(F.col("value").cast("double")).alias("lo"),
        F.max(F.col("value").cast("double")).alias("hi"),
    )
    return (
        columns.join(side_sizes(index), "side")
        .join(listed, ["side", "feature_idx"], "left")
        .select(
            "side",
            "feature_idx",
            "feature",
            "rows",
            F.coalesce("cnt", F.lit(0)).alias("cnt"),
            F.coalesce("s", F.lit(0.0)).alias("s"),
            F.coalesce("ss", F.lit(0.0)).alias("ss"),
            "lo",
            "hi",
        )
    )


def leading_columns(vocabulary: DataFrame, user_count: int = 3, item_count: int = 2) -> DataFrame:
    return vocabulary.where(
        ((F.col("side") == "user") & (F.col("feature_idx") < user_count))
        | ((F.col("side") == "item") & (F.col("feature_idx") < item_count))
    )


def feature_column_stats(matrices: DataFrame, vocabulary: DataFrame, index: DataFrame,
                         user_count: int = 3, item_count: int = 2) -> DataFrame:
    """Mean, population std, min and max of the leading columns over all indexed rows (unlisted = 0)."""
    m = _column_moments(matrices, index, leading_columns(vocabulary, user_count, item_count))
    n = F.col("rows").cast("double")
    mean = F.col("s") / n
    has_zero = F.col("cnt") < F.col("rows")
    lo = F.when(F.col("cnt") == 0, F.lit(0.0)).when(has_zero, F.least("lo", F.lit(0.0))).otherwise(F.col("lo"))
    hi = F.when(F.col("cnt") == 0, F.lit(0.0)).when(has_zero, F.greatest("hi", F.lit(0.0))).otherwise(F.col("hi"))
    var = F.greatest(F.col("ss") / n - mean * mean, F.lit(0.0))
    return m.select(
        "side", "feature_idx", "feature", mean.alias("mean"), F.sqrt(var).alias("std"), lo.alias("min"), hi.alias("max")
    )


def feature_column_sums(matrices: DataFrame, vocabulary: DataFrame, user_from: int = 3, item_from: int = 2) -> DataFrame:
    """Column totals of the remaining columns, all-zero columns included."""
    columns = vocabulary.where(
        ((F.col("side") == "user") & (F.col("feature_idx") >= user_from))
        | ((F.col("side") == "item") & (F.col("feature_idx") >= item_from))
    )
    sums = matrices.groupBy("side", "feature_idx").agg(F.sum(F.col("value").cast("double")).alias("total"))
    return columns.join(sums, ["side", "feature_idx"], "left").select(
        "side", "feature_idx", "feature", F.coalesce("total", F.lit(0.0)).alias("total")
    )


def feature_correlation(matrices: DataFrame, vocabulary: DataFrame, index: DataFrame, width: int = 10) -> DataFrame:
    """Pearson correlation of every ordered pair of the first ``width`` columns per side; null for a constant column.

    One pass builds each row's first ``width`` values and sums their pairwise
    products; rows without listed cells add nothing to any sum but count in n.
    """
    # Cells are in feature order, so the first ``width`` cells of a row hold all that are wanted.
    head = packed_cells(matrices).select(
        "side", F.map_from_arrays(F.slice("f", 1, width), F.slice(F.col("v").cast("array<double>"), 1, width)).alias("m"))
    x = [F.coalesce(F.try_element_at(F.col("m"), F.lit(i)), F.lit(0.0)) for i in range(width)]
    sums = head.select("side", *[x[i].alias(f"x{i}") for i in range(width)]).groupBy("side").agg(
        *[F.sum(f"x{i}").alias(f"s{i}") for i in range(width)],
        *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}_{j}") for i in range(width) for j in range(i, width)],
    )
    moments = _column_moments(feature_cells(matrices), index, vocabulary.where(F.col("feature_idx") < width))
    constant = moments.select(
        "side",
        "feature_idx",
        ((F.col("cnt") == 0) | ((F.col("cnt") == F.col("rows")) & (F.col("lo") == F.col("hi")))).alias("constant"),
        "rows",
    )
    # Long forms of the sums: (side, i, s) and, for both orders of every pair, (side, i, j, p).
    singles = sums.select("side", F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"s{i}").alias("s")) for i in range(width)])))
    products = sums.select(
        "side",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(a).alias("i"), F.lit(b).alias("j"), F.col(f"p{min(a, b)}_{max(a, b)}").alias("p"))
                    for a in range(width)
                    for b in range(width)
                ]
            )
        ),
    )
    pairs = constant.alias("a").join(constant.alias("b"), "side").select(
        "side",
        F.col("a.feature_idx").alias("i"),
        F.col("b.feature_idx").alias("j"),
        (F.col("a.constant") | F.col("b.constant")).alias("constant"),
        F.col("a.rows").cast("double").alias("n"),
    )
    si = singles.select("side", "i", F.col("s").alias("si"))
    sj = singles.select("side", F.col("i").alias("j"), F.col("s").alias("sj"))
    sij = products.select("side", "i", "j", F.col("p").alias("sij"))
    sii = products.where(F.col("i") == F.col("j")).select("side", "i", F.col("p").alias("sii"))
    sjj = products.where(F.col("i") == F.col("j")).select("side", F.col("i").alias("j"), F.col("p").alias("sjj"))
    joined = (
        pairs.join(si, ["side", "i"], "left")
        .join(sj, ["side", "j"], "left")
        .join(sij, ["side", "i", "j"], "left")
        .join(sii, ["side", "i"], "left")
        .join(sjj, ["side", "j"], "left")
        .na.fill(0.0, ["si", "sj", "sij", "sii", "sjj"])
    )
    n = F.col("n")
    cov = n * F.col("sij") - F.col("si") * F.col("sj")
    spread = (n * F.col("sii") - F.col("si") * F.col("si")) * (n * F.col("sjj") - F.col("sj") * F.col("sj"))
    return joined.select(
        "side",
        F.col("i").cast("int").alias("i"),
        F.col("j").cast("int").alias("j"),
        F.when(F.col("constant"), F.lit(None).cast("double")).otherwise(cov / F.sqrt(spread)).alias("corr"),
    )


# Reference SQL: diagnostics over the dense matrices (unlisted cells are 0).
FEATURE_DENSITY_SQL = f"""WITH {FEATURE_CTES},
r AS (SELECT side, count(*) AS rows FROM side_rows GROUP BY side),
c AS (SELECT side, CAST(count(*) AS INTEGER) AS cols FROM vocab GROUP BY side),
n AS (SELECT side, count(*) AS nonzeros FROM matrices GROUP BY side)
SELECT r.side, r.rows, c.cols, coalesce(n.nonzeros, 0) AS nonzeros,
       CAST(coalesce(n.nonzeros, 0) AS DOUBLE) / (r.rows * c.cols) AS density
FROM r JOIN c ON r.side = c.side LEFT JOIN n ON n.side = r.side"""

FEATURE_PREVIEW_SQL = f"""WITH {FEATURE_CTES},
first_rows AS MATERIALIZED (SELECT side, row_idx FROM side_rows WHERE row_idx < 5)
SELECT s.side, s.row_idx, v.feature_idx, v.feature, coalesce(m.value, CAST(0 AS FLOAT)) AS value
FROM first_rows s JOIN vocab v ON v.side = s.side
LEFT JOIN matrices m ON m.side = s.side AND m.row_idx = s.row_idx AND m.feature_idx = v.feature_idx"""

DISTINCT_FEATURE_ROWS_SQL = f"""WITH {FEATURE_CTES},
sig AS (SELECT side, row_idx, string_agg(CAST(feature_idx AS VARCHAR) || ':' || CAST(value AS VARCHAR), ',' ORDER BY feature_idx) AS s
        FROM matrices GROUP BY side, row_idx)
SELECT r.side, count(DISTINCT coalesce(sig.s, '')) AS distinct
FROM side_rows r LEFT JOIN sig ON sig.side = r.side AND sig.row_idx = r.row_idx GROUP BY r.side"""

DENSE_CTES = f"""{FEATURE_CTES},
dense AS (
  SELECT s.side, s.row_idx, v.feature_idx, v.feature, coalesce(CAST(m.value AS DOUBLE), 0.0) AS x
  FROM side_rows s JOIN vocab v ON v.side = s.side AND v.feature_idx < 10
  LEFT JOIN matrices m ON m.side = s.side AND m.row_idx = s.row_idx AND m.feature_idx = v.feature_idx)"""

FEATURE_COLUMN_STATS_SQL = f"""WITH {DENSE_CTES}
SELECT side, feature_idx, feature, avg(x) AS mean, stddev_pop(x) AS std, min(x) AS min, max(x) AS max
FROM dense WHERE (side = 'user' AND feature_idx < 3) OR (side = 'item' AND feature_idx < 2)
GROUP BY side, feature_idx, feature"""

FEATURE_COLUMN_SUMS_SQL = f"""WITH {FEATURE_CTES},
sums AS (SELECT side, feature_idx, sum(CAST(value AS DOUBLE)) AS total FROM matrices GROUP BY side, feature_idx)
SELECT v.side, v.feature_idx, v.feature, coalesce(s.total, 0.0) AS total
FROM vocab v LEFT JOIN sums s ON s.side = v.side AND s.feature_idx = v.feature_idx
WHERE (v.side = 'user' AND v.feature_idx >= 3) OR (v.side = 'item' AND v.feature_idx >= 2)"""

FEATURE_CORRELATION_SQL = f"""WITH {DENSE_CTES}
SELECT a.side, a.feature_idx AS i, b.feature_idx AS j,
       CASE WHEN stddev_pop(a.x) = 0 OR stddev_pop(b.x) = 0 THEN NULL ELSE corr(a.x, b.x) END AS corr
FROM dense a JOIN dense b ON a.side = b.side AND a.row_idx = b.row_idx
GROUP BY a.side, a.feature_idx, b.feature_idx"""
