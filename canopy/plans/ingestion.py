"""Ingestion of raw training and test lines into the tables that training and
scoring read, with a quarantine of every rejected line.

Per batch only the latest delivered copy counts.  Training feature and label
lines pair by (batch, line_no); a pair becomes a training row when both lines
are valid (see :mod:`canopy.functions.lines`).  Every output is written once and
skipped on rerun when complete, so the jobs can be rerun safely after a stop.

Outputs of :func:`ingest_training_tables` (under one folder):

* ``training/``     -- Parquet: batch, line_no, received_at (of the feature file), label, c0..c179
* ``features/``     -- Parquet: batch, line_no, c0..c179
* ``labels/``       -- Parquet: batch, line_no, label
* ``training_csv/`` -- headerless ``label;c0;...;c179`` lines ordered by batch, line_no
* ``quarantine/``   -- Parquet: batch, line_no, source, reason
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.lines import DECIMAL as _DEC
from canopy.functions.lines import NONFINITE_NAME as _NAME
from canopy.functions.lines import field_count, strip_cr, strip_trailing_empty
from canopy.operators.models import run_concurrently
from canopy.sources import raw_lines
from canopy.sources.tables import FEATURES, label_lines, test_lines, train_lines
from canopy.sources.writers import labeled_csv_sink, write_once
from canopy.workspace import is_complete, job_dir


def _columns_from_values(df: DataFrame, keep: list[str]) -> DataFrame:
    return df.select(*keep, *[F.col("values")[i].alias(c) for i, c in enumerate(FEATURES)])


def features_array() -> F.Column:
    """The 180 feature columns packed into one ``array<double>``."""
    return F.array(*[F.col(c) for c in FEATURES]).alias("features")


def ingest_training_tables(
    spark: SparkSession, features: DataFrame, labels: DataFrame, out_dir: str
) -> dict[str, str]:
    """Pair, validate and write the training outputs for raw feature/label lines.

    Returns the output paths.  Outputs already complete are left alone.
    """
    paths = {k: f"{out_dir}/{k}" for k in ("training", "features", "labels", "training_csv", "quarantine")}
    if all(is_complete(spark, p) for p in paths.values()):
        return paths
    checked = raw_lines.pair_training_lines(features, labels).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_once(spark, paths["training"],
                   lambda: _columns_from_values(
                       raw_lines.valid_pairs(checked, ["received_at"]), ["batch", "line_no", "received_at", "label"]))
        write_once(spark, paths["quarantine"], lambda: raw_lines.training_rejects(checked))
    finally:
        checked.unpersist()
    training = spark.read.parquet(paths["training"])

    def csv() -> None:
        if not is_complete(spark, paths["training_csv"]):
            labeled_csv_sink(training, paths["training_csv"], ["label", *FEATURES], ["batch", "line_no"],
                             overwrite=True)

    # The three derived outputs read the written training table and are independent jobs.
    run_concurrently([
        lambda: write_once(spark, paths["features"], lambda: training.select("batch", "line_no", *FEATURES)),
        lambda: write_once(spark, paths["labels"], lambda: training.select("batch", "line_no", "label")),
        csv,
    ])
    return paths


def ingest_test_tables(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Validate the latest copy of each test batch and write ``test/`` (batch,
    line_no, received_at, c0..c179) and ``quarantine/`` (source ``test``)."""
    paths = {"test": f"{out_dir}/test", "quarantine": f"{out_dir}/quarantine"}
    if all(is_complete(spark, p) for p in paths.values()):
        return paths
    checked = raw_lines.check_feature_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_once(spark, paths["test"], lambda: _columns_from_values(
            checked.where(F.col("reason").isNull()), ["batch", "line_no", "received_at"]))
        write_once(spark, paths["quarantine"], lambda: checked.where(F.col("reason").isNotNull()).select(
            "batch", "line_no", F.lit("test").alias("source"), "reason"))
    finally:
        checked.unpersist()
    return paths


def training_rows(spark: SparkSession, training_path: str) -> DataFrame:
    """The written training table as (batch, line_no, label, features array)."""
    t = spark.read.parquet(training_path)
    return t.select("batch", "line_no", "label", features_array())


# ---------------------------------------------------------------- jobs


def ingest_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair, validate and store the training lines; returns the training rows."""
    out = job_dir(spark, "ingest_training_set", tables_dir, ["train_lines", "label_lines"])
    paths = ingest_training_tables(spark, train_lines(spark, tables_dir), label_lines(spark, tables_dir), out)
    return training_rows(spark, paths["training"])


def ingest_test_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and store the latest copy of each test batch; returns the test rows."""
    out = job_dir(spark, "ingest_test_set", tables_dir, ["test_lines"])
    paths = ingest_test_tables(spark, test_lines(spark, tables_dir), out)
    t = spark.read.parquet(paths["test"])
    return t.select("batch", "line_no", features_array())


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the latest training and test copies that ingestion rejects."""
    train = ingest_training_tables(spark, train_lines(spark, tables_dir), label_lines(spark, tables_dir),
                                   job_dir(spark, "ingest_training_set", tables_dir, ["train_lines", "label_lines"]))
    test = ingest_test_tables(spark, test_lines(spark, tables_dir), job_dir(spark, "ingest_test_set", tables_dir, ["test_lines"]))
    q = spark.read.parquet(train["quarantine"]).unionByName(spark.read.parquet(test["quarantine"]))
    return q.select("source", "batch", "line_no", "reason")


def batch_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingested training rows per batch and class."""
    rows = ingest_training_set(spark, tables_dir)
    return rows.groupBy("batch", "label").agg(F.count(F.lit(1)).alias("n"))


def _copy_stats(lines: DataFrame, prefix: str) -> DataFrame:
    # Lines per copy first (one row per delivered copy), then per batch.
    per_copy = lines.groupBy("batch", "received_at").agg(F.count_distinct("line_no").alias("n"))
    return per_copy.groupBy("batch").agg(
        F.max_by("n", "received_at").cast("long").alias(f"{prefix}_lines"),
        F.count(F.lit(1)).cast("int").alias(f"{prefix}_copies"),
    )


def batch_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training batch: lines in the latest feature and label files, copies of each, and whether they match."""
    f = _copy_stats(train_lines(spark, tables_dir), "feature")
    lab = _copy_stats(label_lines(spark, tables_dir), "label")
    both = f.join(lab, "batch", "full")
    out = both.select(
        "batch",
        F.coalesce("feature_lines", F.lit(0)).cast("long").alias("feature_lines"),
        F.coalesce("label_lines", F.lit(0)).cast("long").alias("label_lines"),
        F.coalesce("feature_copies", F.lit(0)).cast("int").alias("feature_copies"),
        F.coalesce("label_copies", F.lit(0)).cast("int").alias("label_copies"),
    )
    return out.withColumn(
        "balanced", (F.col("feature_lines") == F.col("label_lines")) & (F.col("feature_lines") > 0)
    )


def resent_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training feature batches delivered more than once, and how many lines differ between copies."""
    lines = train_lines(spark, tables_dir)
    copies = lines.groupBy("batch").agg(
        F.count_distinct("received_at").cast("int").alias("copies"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    ).where(F.col("copies") >= 2)
    # Per line: in how many copies it appears and whether its text differs between them.
    # Texts are compared by their hashes, so none is shuffled.
    hashed = lines.select("batch", "line_no", "received_at", F.xxhash64("text").alias("hash"))
    per_line = hashed.groupBy("batch", "line_no").agg(
        F.size(F.collect_set("received_at")).alias("present"), (F.min("hash") != F.max("hash")).alias("differs"))
    # A few counts per batch are left to join.
    counted = per_line.groupBy("batch", "present", "differs").agg(F.count(F.lit(1)).alias("n"))
    changed = F.col("differs") | (F.col("present") < F.col("copies"))
    return copies.join(counted, "batch").groupBy(*copies.columns).agg(
        F.sum(F.when(changed, F.col("n")).otherwise(0)).alias("changed_lines"))


def line_width_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field counts of every raw feature line (all copies) per source and batch."""
    def widths(lines: DataFrame, source: str) -> DataFrame:
        return lines.select(F.lit(source).alias("source"), "batch",
                            field_count(strip_cr("text")).alias("fields"))
    both = widths(train_lines(spark, tables_dir), "train").unionByName(widths(test_lines(spark, tables_dir), "test"))
    return both.groupBy("source", "batch", "fields").agg(F.count(F.lit(1)).alias("lines"))


def nonfinite_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NaN, +Infinity and -Infinity values per feature position in the latest training and test files."""
    def special(lines: DataFrame, source: str) -> DataFrame:
        # Only the few lines naming a non-finite value are shuffled and exploded into fields.
        named = lines.withColumn("body", strip_trailing_empty(strip_cr("text"))).where(
            (field_count(F.col("body")) == len(FEATURES))
            & F.lower("body").rlike(r"(^|;) *[+-]?(nan|infinity) *(;|$)")
        )
        rows = raw_lines.of_latest_copies(named, lines).dropDuplicates(["batch", "line_no"])
        fields = rows.select(F.posexplode(F.split("body", ";", -1)).alias("position", "field"))
        v = F.lower(F.trim("field"))
        return fields.select(
            F.lit(source).alias("source"), F.col("position").cast("int").alias("position"),
            (v == "nan").alias("is_nan"),
            v.isin("infinity", "+infinity").alias("is_pos"),
            (v == "-infinity").alias("is_neg"),
        )
    both = special(train_lines(spark, tables_dir), "train").unionByName(special(test_lines(spark, tables_dir), "test"))
    out = both.groupBy("source", "position").agg(
        F.count_if("is_nan").alias("nan_values"),
        F.count_if("is_pos").alias("pos_inf_values"),
        F.count_if("is_neg").alias("neg_inf_values"),
    )
    return out.where((F.col("nan_values") + F.col("pos_inf_values") + F.col("neg_inf_values")) > 0)


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements stating the same results over views named train_lines,
# label_lines and test_lines; the tests compare the jobs with them.



def _latest_sql(table: str) -> str:
    return (f"SELECT DISTINCT batch, line_no, text FROM (SELECT *, max(received_at) OVER (PARTITION BY batch) "
            f"AS latest FROM {table}) WHERE received_at = latest")


def _body_sql(t: str) -> str:
    return rf"regexp_replace(regexp_replace({t}, '\r$', ''), ';+$', '')"


def _values_sql(t: str) -> str:
    return f"list_transform(string_split({_body_sql(t)}, ';'), lambda x: TRY_CAST(trim(x) AS DOUBLE))"


def _feature_reason_sql(t: str) -> str:
    body, vals = _body_sql(t), _values_sql(t)
    field = f" *({_DEC}|{_NAME}) *"
    return (
        rf"CASE WHEN regexp_replace({t}, '\r$', '') = '' THEN 'empty' "
        f"WHEN (CASE WHEN {body} = '' THEN 0 ELSE len(string_split({body}, ';')) END) <> 180 THEN 'width' "
        f"WHEN NOT regexp_full_match({body}, '({field};){{179}}{field}') THEN 'not_number' "
        f"WHEN regexp_matches({body}, '(^|;) *{_NAME} *(;|$)') OR list_max({vals}) = 'inf'::DOUBLE "
        f"OR list_min({vals}) = '-inf'::DOUBLE THEN 'not_finite' END"
    )


def _label_reason_sql(t: str) -> str:
    trimmed = rf"trim(regexp_replace({t}, '\r$', ''))"
    v = f"TRY_CAST({trimmed} AS DOUBLE)"
    return (
        rf"CASE WHEN regexp_replace({t}, '\r$', '') = '' THEN 'empty' "
        f"WHEN NOT regexp_full_match({trimmed}, '({_DEC}|{_NAME})') THEN 'not_number' "
        f"WHEN regexp_full_match({trimmed}, '{_NAME}') OR isnan({v}) OR isinf({v}) THEN 'not_finite' "
        f"WHEN {v} NOT IN (0, 1, 2, 3, 4) THEN 'not_class' END"
    )


_CHECKED_TRAINING_SQL = f"""
WITH f AS ({_latest_sql('train_lines')}), l AS ({_latest_sql('label_lines')}),
p AS (SELECT coalesce(f.batch, l.batch) AS batch, coalesce(f.line_no, l.line_no) AS line_no,
             f.text AS ft, l.text AS lt
      FROM f FULL JOIN l ON f.batch = l.batch AND f.line_no = l.line_no),
checked AS (
  SELECT batch, line_no, ft, lt,
         CASE WHEN ft IS NULL THEN NULL WHEN lt IS NULL THEN 'unpaired' ELSE {_feature_reason_sql('ft')} END
           AS f_reason,
         CASE WHEN lt IS NULL THEN NULL WHEN ft IS NULL THEN 'unpaired' ELSE {_label_reason_sql('lt')} END
           AS l_reason
  FROM p),
training AS (
  SELECT batch, line_no, TRY_CAST(trim(regexp_replace(lt, '\\r$', '')) AS DOUBLE) AS label,
         {_values_sql('ft')} AS features
  FROM checked WHERE ft IS NOT NULL AND lt IS NOT NULL AND f_reason IS NULL AND l_reason IS NULL)
"""

INGEST_TRAINING_SET_SQL = _CHECKED_TRAINING_SQL + "SELECT * FROM training"

BATCH_CLASS_COUNTS_SQL = _CHECKED_TRAINING_SQL + (
    "SELECT batch, label, count(*)::BIGINT AS n FROM training GROUP BY batch, label")

_CHECKED_TEST_SQL = f"""
, t AS ({_latest_sql('test_lines')}),
test_checked AS (SELECT batch, line_no, text, {_feature_reason_sql('text')} AS reason FROM t)
"""

INGEST_TEST_SET_SQL = _CHECKED_TRAINING_SQL + _CHECKED_TEST_SQL + (
    f"SELECT batch, line_no, {_values_sql('text')} AS features FROM test_checked WHERE reason IS NULL")

REJECTED_LINES_SQL = _CHECKED_TRAINING_SQL + _CHECKED_TEST_SQL + """
SELECT 'features' AS source, batch, line_no, f_reason AS reason FROM checked WHERE f_reason IS NOT NULL
UNION ALL SELECT 'labels', batch, line_no, l_reason FROM checked WHERE l_reason IS NOT NULL
UNION ALL SELECT 'test', batch, line_no, reason FROM test_checked WHERE reason IS NOT NULL
"""

BATCH_LINE_COUNTS_SQL = """
WITH fc AS (SELECT batch, received_at, count(DISTINCT line_no) AS n FROM train_lines GROUP BY ALL),
f AS (SELECT batch, arg_max(n, received_at) AS lines, count(*) AS copies FROM fc GROUP BY batch),
lc AS (SELECT batch, received_at, count(DISTINCT line_no) AS n FROM label_lines GROUP BY ALL),
l AS (SELECT batch, arg_max(n, received_at) AS lines, count(*) AS copies FROM lc GROUP BY batch)
SELECT coalesce(f.batch, l.batch) AS batch,
       coalesce(f.lines, 0)::BIGINT AS feature_lines, coalesce(l.lines, 0)::BIGINT AS label_lines,
       coalesce(f.copies, 0)::INTEGER AS feature_copies, coalesce(l.copies, 0)::INTEGER AS label_copies,
       (coalesce(f.lines, 0) = coalesce(l.lines, 0) AND coalesce(f.lines, 0) > 0) AS balanced
FROM f FULL JOIN l ON f.batch = l.batch
"""

RESENT_BATCHES_SQL = """
WITH copies AS (
  SELECT batch, count(DISTINCT received_at)::INTEGER AS copies, min(received_at) AS first_received,
         max(received_at) AS last_received
  FROM train_lines GROUP BY batch HAVING count(DISTINCT received_at) >= 2),
per_line AS (
  SELECT batch, line_no, count(DISTINCT received_at) AS present, count(DISTINCT text) AS texts
  FROM train_lines WHERE batch IN (SELECT batch FROM copies) GROUP BY ALL)
SELECT c.batch, c.copies, c.first_received, c.last_received,
       count_if(p.texts > 1 OR p.present < c.copies)::BIGINT AS changed_lines
FROM copies c JOIN per_line p ON c.batch = p.batch
GROUP BY c.batch, c.copies, c.first_received, c.last_received
"""

LINE_WIDTH_CHECK_SQL = r"""
SELECT source, batch, fields::INTEGER AS fields, count(*)::BIGINT AS lines FROM (
  SELECT source, batch, CASE WHEN t = '' THEN 0 ELSE len(string_split(t, ';')) END AS fields FROM (
    SELECT 'train' AS source, batch, regexp_replace(text, '\r$', '') AS t FROM train_lines
    UNION ALL
    SELECT 'test', batch, regexp_replace(text, '\r$', '') FROM test_lines))
GROUP BY ALL
"""

NONFINITE_VALUES_SQL = f"""
WITH lines AS (SELECT 'train' AS source, text FROM ({_latest_sql('train_lines')})
               UNION ALL SELECT 'test', text FROM ({_latest_sql('test_lines')})),
b AS (SELECT source, {_body_sql('text')} AS body FROM lines),
w AS (SELECT source, string_split(body, ';') AS parts FROM b
      WHERE body <> '' AND len(string_split(body, ';')) = 180),
u AS (SELECT source, unnest(range(180)) AS position, lower(trim(unnest(parts))) AS v FROM w)
SELECT source, position::INTEGER AS position, count_if(v = 'nan')::BIGINT AS nan_values,
       count_if(v IN ('infinity', '+infinity'))::BIGINT AS pos_inf_values,
       count_if(v = '-infinity')::BIGINT AS neg_inf_values
FROM u GROUP BY ALL HAVING count_if(v IN ('nan', 'infinity', '+infinity', '-infinity')) > 0
"""
