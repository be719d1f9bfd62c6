"""Jobs over the case table (``tumour_cases``): profiling, cleaning, statistics, splits and folds."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_lab.functions.columns import drop_unnamed_columns, trim_column_names
from tabular_lab.functions.labels import encode_label_map as label_map
from tabular_lab.functions.labels import encode_label_replace as label_replace
from tabular_lab.functions.labels import suggested_code
from tabular_lab.operators import sampling, stats
from tabular_lab.operators.cases import labelled_cases, present, unique_ids
from tabular_lab.operators.scaling import standardize as standardize_cols
from tabular_lab.session import output_path
from tabular_lab.sources.delimited import write_headed_csv, read_headed_csv
from tabular_lab.sources.tables import MEASUREMENTS, read_table

MEAS_SQL = ", ".join(MEASUREMENTS)
PRESENT_SQL = " AND ".join(f"{c} IS NOT NULL AND (isfinite({c}) OR isinf({c}))" for c in MEASUREMENTS)

# Usable cases in DuckDB: known code, complete measurements, exact copies once, unique ids.
USABLE_CTE = f"""usable AS (
  SELECT id, CASE diagnosis WHEN 'M' THEN 1 ELSE 0 END AS label, {MEAS_SQL} FROM (
    SELECT DISTINCT id, diagnosis, {MEAS_SQL} FROM tumour_cases WHERE diagnosis IN ('M', 'B') AND {PRESENT_SQL}
  ) QUALIFY count(*) OVER (PARTITION BY id) = 1
)"""


def split_cte(test_size: Fraction = Fraction(1, 5), seed: int = 42) -> str:
    """DuckDB CTEs ``ranked`` and ``split`` (id, label, split) over ``usable``."""
    num, den = test_size.numerator, test_size.denominator
    return f"""ranked AS (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('{seed}:' || id::VARCHAR), id) - 1 AS rk FROM usable
),
counts AS (SELECT label, count(*) AS n_c FROM usable GROUP BY label),
tot AS (SELECT label, n_c, sum(n_c) OVER () AS n, ({num} * sum(n_c) OVER () + {den - 1}) // {den} AS t FROM counts),
fl AS (SELECT *, (t * n_c) // n AS f, (t * n_c) % n AS rem FROM tot),
quota AS (SELECT label, f + CASE WHEN row_number() OVER (ORDER BY rem DESC, label) <= t - sum(f) OVER () THEN 1 ELSE 0 END AS q FROM fl),
split AS (SELECT r.*, CASE WHEN r.rk < q.q THEN 'test' ELSE 'train' END AS split FROM ranked r JOIN quota q USING (label))"""


def fold_cte(source: str, k: int = 5, seed: int = 42, name: str = "folded") -> str:
    """DuckDB CTE ``<name>``: rows of ``source`` with stratified, unshuffled folds in hash order."""
    return f"""{name}_r AS (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('{seed}:' || id::VARCHAR), id) - 1 AS frk FROM {source}
),
{name}_c AS (SELECT label, count(*) AS n_c FROM {source} GROUP BY label),
{name}_s AS (SELECT label, n_c, coalesce(sum(n_c) OVER (ORDER BY label ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS st FROM {name}_c),
{name}_q AS (
  SELECT s.label, f.fold,
         greatest((s.st + s.n_c - f.fold + {k - 1}) // {k}, 0) - greatest((s.st - f.fold + {k - 1}) // {k}, 0) AS q
  FROM {name}_s s, (SELECT range::INTEGER AS fold FROM range({k})) f
),
{name}_b AS (SELECT label, fold, sum(q) OVER (PARTITION BY label ORDER BY fold) - q AS lo, sum(q) OVER (PARTITION BY label ORDER BY fold) AS hi FROM {name}_q),
{name} AS (SELECT r.*, b.fold FROM {name}_r r JOIN {name}_b b ON r.label = b.label AND r.frk >= b.lo AND r.frk < b.hi)"""


def shuffled_fold_cte(source: str, k: int = 5, seed: int = 42, name: str = "sfolded") -> str:
    """DuckDB CTE ``<name>``: rows of ``source`` cut in hash order into k contiguous folds."""
    return f"""{name}_r AS (
  SELECT *, row_number() OVER (ORDER BY md5('{seed}:' || id::VARCHAR), id) - 1 AS srk, count(*) OVER () AS sn FROM {source}
),
{name} AS (
  SELECT * EXCLUDE (srk, sn), (CASE WHEN srk < (sn % {k}) * (sn // {k} + 1) THEN srk // (sn // {k} + 1)
               ELSE (sn % {k}) + (srk - (sn % {k}) * (sn // {k} + 1)) // (sn // {k}) END)::INTEGER AS fold
  FROM {name}_r
)"""


def cases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tumour_cases")


def usable_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Cases with an exact M/B code and all 30 measurements present, exact copies once, ids unique."""
    return labelled_cases(cases(spark, folder))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the case table: position, type, present values and the row count."""
    return stats.table_profile(cases(spark, folder))


TABLE_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    [
        "SELECT 1 AS position, 'id' AS column, 'bigint' AS type, count(id)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM tumour_cases",
        "SELECT 2, 'diagnosis', 'string', count(diagnosis)::BIGINT, count(*)::BIGINT FROM tumour_cases",
    ]
    + [
        f"SELECT {i + 3}, '{c}', 'double', count(CASE WHEN (isfinite({c}) OR isinf({c})) THEN 1 END)::BIGINT, count(*)::BIGINT FROM tumour_cases"
        for i, c in enumerate(MEASUREMENTS)
    ]
    + ["SELECT 33, 'unnamed_32', 'string', count(unnamed_32)::BIGINT, count(*)::BIGINT FROM tumour_cases"]
) + ")"


def select_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the case table classified as numeric or categorical by its type."""
    return stats.column_kinds(cases(spark, folder))


SELECT_BY_TYPE_SQL = "SELECT * FROM (VALUES (1, 'id', 'bigint', 'numeric'), (2, 'diagnosis', 'string', 'categorical'), " + ", ".join(
    f"({i + 3}, '{c}', 'double', 'numeric')" for i, c in enumerate(MEASUREMENTS)
) + ", (33, 'unnamed_32', 'string', 'categorical')) t(position, \"column\", type, kind)"


def _pairs_sql(columns_sql: str, names: list[str], with_n: bool) -> str:
    unpivot = " UNION ALL ".join(
        f"SELECT rid, '{c}' AS col, {i} AS pos, CASE WHEN (isfinite({c}::DOUBLE) OR isinf({c}::DOUBLE)) THEN {c}::DOUBLE END AS v FROM base"
        for i, c in enumerate(names)
    )
    n_col = "count(*)::BIGINT AS n, " if with_n else ""
    return f"""WITH base AS (SELECT row_number() OVER () AS rid, {columns_sql} FROM tumour_cases),
long AS ({unpivot}),
pairs AS (
  SELECT a.col AS col_a, b.col AS col_b, a.v AS x, b.v AS y
  FROM long a JOIN long b ON a.rid = b.rid WHERE a.v IS NOT NULL AND b.v IS NOT NULL
),
names AS (SELECT DISTINCT col FROM long),
agg AS (SELECT col_a, col_b, count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy
        FROM pairs GROUP BY col_a, col_b)
SELECT a.col AS col_a, b.col AS col_b, {"coalesce(g.n, 0)::BIGINT AS n, " if with_n else ""}
  CASE WHEN g.n >= 2 AND g.sxx > 0 AND g.syy > 0 THEN
    CASE WHEN a.col = b.col THEN 1.0 ELSE greatest(-1.0, least(1.0, g.sxy / sqrt(g.sxx * g.syy))) END END AS r
FROM names a CROSS JOIN names b LEFT JOIN agg g ON g.col_a = a.col AND g.col_b = b.col"""


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of the 30 measurements (900 ordered pairs)."""
    return stats.correlation_matrix(cases(spark, folder), MEASUREMENTS)


CORRELATION_MATRIX_SQL = _pairs_sql(MEAS_SQL, MEASUREMENTS, with_n=True)


def correlation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of the measurements and the encoded diagnosis, after header clean-up."""
    df = drop_unnamed_columns(trim_column_names(cases(spark, folder)))
    df = df.withColumn("diagnosis", label_map("diagnosis"))
    numeric = stats.select_by_type(df.drop("id"), "numeric")
    return stats.correlation_matrix(numeric, numeric.columns).select("col_a", "col_b", "r")


CORRELATION_REPORT_SQL = _pairs_sql(
    MEAS_SQL + ", CASE diagnosis WHEN 'M' THEN 1 WHEN 'B' THEN 0 END AS diagnosis",
    MEASUREMENTS + ["diagnosis"],
    with_n=False,
)


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 measurements standardized over deduplicated cases (population deviation)."""
    base = unique_ids(cases(spark, folder))
    return standardize_cols(base.select("id", *MEASUREMENTS), MEASUREMENTS)


STANDARDIZE_SQL = f"""WITH base AS (
  SELECT * FROM (SELECT DISTINCT * FROM tumour_cases) QUALIFY count(*) OVER (PARTITION BY id) = 1
),
clean AS (SELECT id, {", ".join(f"CASE WHEN (isfinite({c}) OR isinf({c})) THEN {c} END AS {c}" for c in MEASUREMENTS)} FROM base),
st AS (SELECT {", ".join(f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) > 0 THEN stddev_pop({c}) ELSE 1 END AS s_{c}" for c in MEASUREMENTS)} FROM clean)
SELECT id, {", ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in MEASUREMENTS)} FROM clean, st"""


def features_and_label(spark: SparkSession, folder: str) -> DataFrame:
    """Per labelled case: id, encoded label and the ordered feature vector (NULL for missing)."""
    df = labelled_cases(cases(spark, folder), require_complete=False)
    feats = F.array(*[F.when(present(c), F.col(c)) for c in MEASUREMENTS])
    return df.select("id", "label", feats.alias("features"))


FEATURES_AND_LABEL_SQL = f"""SELECT id, CASE diagnosis WHEN 'M' THEN 1 ELSE 0 END AS label,
  [{", ".join(f"CASE WHEN (isfinite({c}) OR isinf({c})) THEN {c} END" for c in MEASUREMENTS)}] AS features
FROM (SELECT DISTINCT id, diagnosis, {MEAS_SQL} FROM tumour_cases WHERE diagnosis IN ('M', 'B'))
QUALIFY count(*) OVER (PARTITION BY id) = 1"""


def encode_label_map(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis M to 1 and B to 0; any other value to NULL."""
    return cases(spark, folder).select("id", "diagnosis", label_map("diagnosis").alias("label"))


ENCODE_LABEL_MAP_SQL = """SELECT id, diagnosis, CASE WHEN diagnosis = 'M' THEN 1 WHEN diagnosis = 'B' THEN 0 END AS label
FROM tumour_cases"""


def encode_label_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis M to '1' and B to '0'; other values pass through."""
    return cases(spark, folder).select("id", "diagnosis", label_replace("diagnosis").alias("label"))


ENCODE_LABEL_REPLACE_SQL = """SELECT id, diagnosis,
  CASE WHEN diagnosis = 'M' THEN '1' WHEN diagnosis = 'B' THEN '0' ELSE diagnosis END AS label
FROM tumour_cases"""


def reorder_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The case table without unnamed columns and with the diagnosis last."""
    df = drop_unnamed_columns(cases(spark, folder))
    last = ["diagnosis"]
    return df.select(*[c for c in df.columns if c not in last], *last)


REORDER_COLUMNS_SQL = f"SELECT id, {MEAS_SQL}, diagnosis FROM tumour_cases"


def label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct diagnosis value with its count, encoded label and a suggested clean code."""
    df = cases(spark, folder).groupBy("diagnosis").agg(F.count(F.lit(1)).alias("n"))
    return df.select("diagnosis", "n", label_map("diagnosis").alias("label"), suggested_code("diagnosis").alias("suggested"))


LABEL_AUDIT_SQL = """SELECT diagnosis, count(*)::BIGINT AS n,
  CASE WHEN diagnosis = 'M' THEN 1 WHEN diagnosis = 'B' THEN 0 END AS label,
  CASE WHEN upper(trim(diagnosis)) IN ('M', 'B') THEN upper(trim(diagnosis)) END AS suggested
FROM tumour_cases GROUP BY diagnosis"""


def duplicate_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on two or more rows, with their row count and number of distinct rows."""
    df = cases(spark, folder)
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__c"))
    per_id = distinct_rows.groupBy("id").agg(
        F.sum("__c").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_distinct")
    )
    return per_id.filter(F.col("n_rows") >= 2)


DUPLICATE_CASES_SQL = """SELECT id, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct
FROM (SELECT *, count(*) AS c FROM tumour_cases GROUP BY ALL) GROUP BY id HAVING sum(c) >= 2"""


def feature_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of each measurement (rank error at most 0.0001 n)."""
    return stats.approx_quantiles(cases(spark, folder), MEASUREMENTS)


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the case table as a headed CSV folder and return it read back with the table's schema.

    Fails if the folder doesn't hold as many rows as the table.
    """
    df = cases(spark, folder)
    path = output_path(spark, "tumour_cases_csv")
    write_headed_csv(df, path)
    back = read_headed_csv(spark, path, df.schema)
    written, found = df.count(), back.count()
    if written != found:
        raise ValueError(f"{path} holds {found} rows of {written}")
    return back


CSV_SINK_SQL = "SELECT * FROM tumour_cases"


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Usable cases split 80/20 into train and test per label, in hash order of seed 42."""
    df = usable_cases(spark, folder).select("id", "label")
    return sampling.stratified_split(df, test_size=Fraction(1, 5), seed=42).select("id", "label", "split")


STRATIFIED_SPLIT_SQL = "WITH " + USABLE_CTE + ",\n" + split_cte() + "\nSELECT id, label, split FROM split"


def stratified_kfold(spark: SparkSession, folder: str) -> DataFrame:
    """Usable cases in five stratified, unshuffled folds."""
    df = usable_cases(spark, folder).select("id", "label")
    return sampling.stratified_folds(df, k=5, seed=42).select("id", "label", "fold")


STRATIFIED_KFOLD_SQL = "WITH " + USABLE_CTE + ",\n" + fold_cte("usable") + "\nSELECT id, label, fold FROM folded"


def shuffled_kfold(spark: SparkSession, folder: str) -> DataFrame:
    """Usable cases in five shuffled, unstratified folds of near-equal size."""
    df = usable_cases(spark, folder).select("id")
    return sampling.shuffled_folds(df, k=5, seed=42).select("id", "fold")


SHUFFLED_KFOLD_SQL = "WITH " + USABLE_CTE + ",\n" + shuffled_fold_cte("usable") + "\nSELECT id, fold FROM sfolded"
