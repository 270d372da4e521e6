"""Reports over the scoring log: what the served models predicted, how often a
specialist overrode the base model, and how well the served class matches the
ground truth that arrives later.

The served class ("result") is the base prediction overridden by the first
specialist -- class 4, then 0, then 3 -- that predicts its class (0.0).
Retried writes share a ``score_id`` and count once.  Reports are grouped by
``model_version`` because several model generations score the same lines.

Each job has a DuckDB statement beside it (``*_SQL``) that states the same
result over a view named ``score_log``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.labels import served_class
from canopy.operators import metrics
from canopy.operators.scorelog import (
    SPECIALIST_COLUMNS,
    dedup_scores,
    labeled_served,
    served_scores,
)
from canopy.sources.tables import score_log

VERSION = ["model_version"]

# ---------------------------------------------------------------- shared SQL
_SERVED_SQL = """
WITH dedup AS (SELECT DISTINCT * FROM score_log),
served AS (
  SELECT *,
    CASE WHEN prediction4 = 0 THEN 4.0 WHEN prediction0 = 0 THEN 0.0
         WHEN prediction3 = 0 THEN 3.0 ELSE prediction END AS result,
    CASE WHEN prediction4 = 0 THEN 'class4' WHEN prediction0 = 0 THEN 'class0'
         WHEN prediction3 = 0 THEN 'class3' ELSE 'base' END AS decided_by
  FROM dedup),
labeled AS (SELECT * FROM served WHERE label IS NOT NULL)
"""

_PAIRS_SQL = _SERVED_SQL + """,
pairs AS (SELECT model_version, label, result AS prediction, count(*)::BIGINT AS n
          FROM labeled GROUP BY ALL),
classes AS (SELECT model_version, label AS cls FROM pairs
            UNION SELECT model_version, prediction FROM pairs),
grid AS (SELECT DISTINCT p.model_version, p.label, c.cls AS prediction
         FROM pairs p JOIN classes c USING (model_version)),
cells AS (SELECT g.model_version, g.label, g.prediction, coalesce(p.n, 0)::BIGINT AS n
          FROM grid g LEFT JOIN pairs p USING (model_version, label, prediction)),
per_class AS (
  SELECT t.model_version, t.label, t.support, t.tp,
         (coalesce(pr.predicted, 0) - t.tp)::BIGINT AS fp,
         sum(t.support) OVER (PARTITION BY t.model_version) AS total
  FROM (SELECT model_version, label, sum(n)::BIGINT AS support,
               coalesce(sum(n) FILTER (WHERE label = prediction), 0)::BIGINT AS tp
        FROM pairs GROUP BY ALL) t
  LEFT JOIN (SELECT model_version, prediction AS label, sum(n) AS predicted FROM pairs GROUP BY ALL) pr
  USING (model_version, label)),
metrics AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
         tp / support AS recall,
         CASE WHEN total = support THEN NULL ELSE fp / (total - support) END AS fpr
  FROM per_class),
metrics_f1 AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2.0 * precision * recall / (precision + recall)
                 ELSE 0.0 END AS f1
  FROM metrics)
"""

# ---------------------------------------------------------------- jobs

SCORE_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM score_log"


def score_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring log with each retried write kept once (one row per score_id)."""
    return dedup_scores(score_log(spark, tables_dir))


ENSEMBLE_OVERRIDE_SQL = _SERVED_SQL + "SELECT score_id, model_version, result, decided_by FROM served"


def ensemble_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served class of every scoring event and which model decided it."""
    return served_scores(score_log(spark, tables_dir)).select(
        "score_id", "model_version", "result", "decided_by"
    )


OVERRIDE_SOURCES_SQL = _SERVED_SQL + """
SELECT model_version, decided_by, count(*)::BIGINT AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY model_version) AS share
FROM served GROUP BY model_version, decided_by
"""


def override_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each specialist overrode the base model, per model version."""
    counts = served_scores(score_log(spark, tables_dir)).groupBy("model_version", "decided_by").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy("model_version"))
    return counts.withColumn("share", F.col("n") / total)


OVERRIDE_GAIN_SQL = _SERVED_SQL + """
SELECT model_version, count(*)::BIGINT AS n,
       count_if(prediction = label)::BIGINT AS base_correct,
       count_if(result = label)::BIGINT AS result_correct,
       count_if(prediction = label) / count(*) AS base_accuracy,
       count_if(result = label) / count(*) AS result_accuracy
FROM labeled GROUP BY ALL
"""


def override_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the base prediction versus the overridden result, per version."""
    rows = labeled_served(score_log(spark, tables_dir))
    return rows.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("label")).alias("base_correct"),
        F.count_if(F.col("result") == F.col("label")).alias("result_correct"),
    ).withColumns({
        "base_accuracy": F.col("base_correct") / F.col("n"),
        "result_accuracy": F.col("result_correct") / F.col("n"),
    })


def _version_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = labeled_served(score_log(spark, tables_dir))
    return metrics.pair_counts(rows, "label", "result", VERSION)


EVALUATION_REPORT_SQL = _PAIRS_SQL + """
SELECT model_version, sum(support)::BIGINT AS n, sum(tp) / sum(support) AS accuracy,
       sum(precision * support) / sum(support) AS weighted_precision,
       sum(recall * support) / sum(support) AS weighted_recall,
       sum(f1 * support) / sum(support) AS weighted_f1,
       CASE WHEN count_if(fpr IS NULL) > 0 THEN NULL ELSE sum(fpr * support) / sum(support) END
         AS weighted_fpr
FROM metrics_f1 GROUP BY ALL
"""


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall, F1 and FPR per version."""
    pc = _version_pairs(spark, tables_dir)
    return metrics.weighted_metrics(None, by=VERSION, counts=pc)


CONFUSION_MATRIX_SQL = _PAIRS_SQL + "SELECT * FROM cells"


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled rows per version, true class and served class, zero cells included."""
    return metrics.confusion_matrix(None, by=VERSION, counts=_version_pairs(spark, tables_dir))


CONFUSION_MATRIX_PCT_SQL = _PAIRS_SQL + """
SELECT *, (100 * n // support)::INTEGER AS pct
FROM (SELECT *, sum(n) OVER (PARTITION BY model_version, label)::BIGINT AS support FROM cells)
"""


def confusion_matrix_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each confusion cell as a truncated whole percentage of its true class."""
    return metrics.confusion_matrix_pct(None, by=VERSION, counts=_version_pairs(spark, tables_dir))


PER_CLASS_METRICS_SQL = _PAIRS_SQL + """
SELECT model_version, label, support, tp, fp, precision, recall, f1, fpr FROM metrics_f1
"""


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and FPR of the served class per version and true class."""
    return metrics.per_class_metrics(None, by=VERSION, counts=_version_pairs(spark, tables_dir))


SPECIALIST_SCORES_SQL = _SERVED_SQL + """,
unpivoted AS (
  SELECT model_version, 4.0 AS target, prediction4 AS pred, label FROM labeled WHERE prediction4 IS NOT NULL
  UNION ALL
  SELECT model_version, 0.0, prediction0, label FROM labeled WHERE prediction0 IS NOT NULL
  UNION ALL
  SELECT model_version, 3.0, prediction3, label FROM labeled WHERE prediction3 IS NOT NULL),
counts AS (
  SELECT model_version, target,
         count_if(label = target AND pred = 0)::BIGINT AS tp,
         count_if(label = target AND pred = 1)::BIGINT AS fn,
         count_if(label <> target AND pred = 0)::BIGINT AS fp,
         count_if(label <> target AND pred = 1)::BIGINT AS tn
  FROM unpivoted GROUP BY ALL)
SELECT *, CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS target_recall,
       CASE WHEN tn = 0 THEN NULL ELSE fp / tn END AS fp_per_tn
FROM counts
"""


def specialist_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts, recall and false positives per true negative of each
    logged specialist (target 4, 0, 3), per model version."""
    rows = dedup_scores(
        score_log(spark, tables_dir).where(F.col("label").isNotNull()),
        ["model_version", "label", *SPECIALIST_COLUMNS],
    )
    unpivoted = rows.select(
        "model_version", "label",
        F.expr("stack(3, 4.0D, prediction4, 0.0D, prediction0, 3.0D, prediction3) AS (target, pred)"),
    ).where(F.col("pred").isNotNull())
    truth = F.when(F.col("label") == F.col("target"), F.lit(0.0)).otherwise(F.lit(1.0))
    counts = metrics.one_vs_rest_counts(
        unpivoted.withColumn("truth", truth), "truth", "pred", ["model_version", "target"]
    )
    return metrics.one_vs_rest_rates(counts).select(
        "model_version", "target", "tp", "fn", "fp", "tn", "target_recall", "fp_per_tn"
    )


ROWS_BY_OUTCOME_SQL = _SERVED_SQL + """
SELECT score_id, batch, line_no, model_version, scored_at FROM labeled WHERE label = 3 AND result = 2
"""


def rows_by_outcome(spark: SparkSession, tables_dir: str, true_class: float = 3.0,
                    served: float = 2.0) -> DataFrame:
    """Scoring events with a given true class and served class (default 3 served as 2)."""
    rows = labeled_served(score_log(spark, tables_dir), ["batch", "line_no", "scored_at"])
    return metrics.outcome_filter(rows, true_class, served, "label", "result").select(
        "score_id", "batch", "line_no", "model_version", "scored_at"
    )


CONFUSION_TOP_PAIRS_SQL = _PAIRS_SQL + """
SELECT model_version, rank::INTEGER AS rank, label, prediction, n FROM (
  SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY n DESC, label, prediction) AS rank
  FROM pairs WHERE label <> prediction)
WHERE rank <= 3
"""


def confusion_top_pairs(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` most frequent mistakes (true, served) per version."""
    mistakes = _version_pairs(spark, tables_dir).where(F.col("label") != F.col("prediction"))
    w = Window.partitionBy("model_version").orderBy(F.desc("n"), "label", "prediction")
    return (
        mistakes.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("model_version", "rank", "label", "prediction", "n")
    )


def _utc_day(ts: str):
    # Calendar day in UTC, independent of the session time zone.
    return F.expr(f"date_from_unix_date(cast(floor(unix_micros({ts}) / 86400000000) as int))")


DAILY_ACCURACY_SQL = _SERVED_SQL + """
SELECT model_version, CAST(scored_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*)::BIGINT AS scored, count(label)::BIGINT AS labeled,
       (count(*) FILTER (WHERE result = label))::BIGINT AS correct,
       CASE WHEN count(label) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE result = label)) / count(label) END AS accuracy
FROM served GROUP BY ALL
"""


def daily_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows scored, rows labeled so far, and served-class accuracy per version and UTC day."""
    rows = served_scores(score_log(spark, tables_dir), ["scored_at"])
    out = rows.groupBy("model_version", _utc_day("scored_at").alias("day")).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count("label").alias("labeled"),
        F.count_if(F.col("result") == F.col("label")).alias("correct"),
    )
    return out.withColumn(
        "accuracy", F.when(F.col("labeled") > 0, F.col("correct") / F.col("labeled"))
    )


# While a version has fewer labeled rows than the sketch accuracy, the
# estimate is exact: the smallest delay whose rank reaches q * n.
LABEL_DELAY_QUANTILES_SQL = """
WITH d AS (SELECT model_version, (epoch_us(labeled_at) - epoch_us(scored_at)) // 1000000 AS delay
           FROM (SELECT DISTINCT * FROM score_log) WHERE label IS NOT NULL AND labeled_at IS NOT NULL),
r AS (SELECT model_version, delay, row_number() OVER (PARTITION BY model_version ORDER BY delay) AS rn,
             count(*) OVER (PARTITION BY model_version) AS n FROM d)
SELECT model_version, 0.5 AS q, (min(delay) FILTER (WHERE rn >= 0.5 * n))::BIGINT AS delay_seconds
FROM r GROUP BY model_version
UNION ALL
SELECT model_version, 0.9, (min(delay) FILTER (WHERE rn >= 0.9 * n))::BIGINT FROM r GROUP BY model_version
UNION ALL
SELECT model_version, 0.99, (min(delay) FILTER (WHERE rn >= 0.99 * n))::BIGINT FROM r GROUP BY model_version
"""


def label_delay_quantiles(spark: SparkSession, tables_dir: str,
                          quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                          accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile label delay (seconds) per version.

    ``percentile_approx`` merges per-partition quantile sketches, so no group is
    ever gathered in one task; with ``accuracy`` 10000 the rank error is at most
    n/10000.
    """
    rows = dedup_scores(
        score_log(spark, tables_dir).where(F.col("label").isNotNull()),
        ["model_version", "scored_at", "labeled_at"],
    )
    delay = F.expr("cast(floor((unix_micros(labeled_at) - unix_micros(scored_at)) / 1000000) as bigint)")
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_version = rows.groupBy("model_version").agg(
        F.percentile_approx(delay, qs, accuracy).alias("_values")
    )
    return per_version.select(
        "model_version",
        F.explode(F.arrays_zip(qs.alias("q"), F.col("_values").alias("delay_seconds"))).alias("_z"),
    ).select("model_version", F.col("_z.q").alias("q"), F.col("_z.delay_seconds").cast("long").alias("delay_seconds"))


def distinct_scored_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct test lines (batch, line_no) scored per version.

    A two-stage distinct count over a 64-bit hash of (batch, line_no): keys are
    de-duplicated map-side (repeated rows and rescorings of a line collapse
    before the shuffle) and only (version, hash) pairs are shuffled.  Hash
    collisions are the only error -- about n^2 / 2^65 lines, a relative error
    below 1e-8 even at 10^11 lines.  On Spark this is cheaper than a
    HyperLogLog sketch fine enough to guarantee 2%, whose per-group register
    arrays dominate at small and medium sizes.
    """
    rows = score_log(spark, tables_dir).select("model_version", F.xxhash64("batch", "line_no").alias("_line"))
    return rows.groupBy("model_version").agg(F.count_distinct("_line").cast("long").alias("lines"))


DISTINCT_SCORED_LINES_SQL = """
SELECT model_version, count(DISTINCT (batch, line_no))::BIGINT AS lines FROM score_log GROUP BY 1
"""


ACCURACY_BY_BATCH_SQL = _SERVED_SQL + """
SELECT batch, model_version, count(*)::BIGINT AS n, count_if(result = label)::BIGINT AS correct,
       count_if(result = label) / count(*) AS accuracy
FROM labeled GROUP BY ALL
"""


def accuracy_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served-class accuracy per test batch and version."""
    rows = labeled_served(score_log(spark, tables_dir), ["batch"])
    return metrics.accuracy(rows, "label", "result", ["batch", "model_version"])


SERVED_CLASS_COUNTS_SQL = _SERVED_SQL + """
SELECT model_version, CAST(date_trunc('month', scored_at AT TIME ZONE 'UTC') AS DATE) AS month,
       result, count(*)::BIGINT AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY model_version, month) AS share
FROM served GROUP BY 1, 2, 3
"""


def served_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served-class mix per version and UTC month, labeled or not."""
    rows = served_scores(score_log(spark, tables_dir), ["scored_at"])
    counts = rows.groupBy(
        "model_version", F.trunc(_utc_day("scored_at"), "month").alias("month"), "result"
    ).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("model_version", "month"))
    return counts.withColumn("share", F.col("n") / total)


SPECIALIST_OVERRIDE_PRECISION_SQL = _SERVED_SQL + """
SELECT model_version, decided_by, count(*)::BIGINT AS n,
       count_if(result = label)::BIGINT AS override_correct,
       count_if(prediction = label)::BIGINT AS base_correct,
       count_if(result = label) / count(*) AS override_precision,
       count_if(prediction = label) / count(*) AS base_accuracy,
       (count_if(result = label) - count_if(prediction = label))::BIGINT AS net_gain
FROM labeled WHERE decided_by <> 'base' GROUP BY model_version, decided_by
"""


def specialist_override_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per version and specialist, on labeled rows where that specialist set the
    served class: how often the override was right, how often the base
    prediction it replaced would have been, and the net rows gained."""
    rows = labeled_served(score_log(spark, tables_dir)).where(F.col("decided_by") != "base")
    out = rows.groupBy("model_version", "decided_by").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("result") == F.col("label")).alias("override_correct"),
        F.count_if(F.col("prediction") == F.col("label")).alias("base_correct"),
    )
    return out.withColumns({
        "override_precision": F.col("override_correct") / F.col("n"),
        "base_accuracy": F.col("base_correct") / F.col("n"),
        "net_gain": (F.col("override_correct") - F.col("base_correct")).cast("long"),
    })


CLASS_MIX_BY_MONTH_SQL = _SERVED_SQL + """,
months AS (SELECT *, CAST(date_trunc('month', scored_at AT TIME ZONE 'UTC') AS DATE) AS month FROM labeled),
classes AS (SELECT model_version, month, result AS class, 1 AS served, 0 AS actual FROM months
            UNION ALL SELECT model_version, month, label, 0, 1 FROM months),
counts AS (SELECT model_version, month, class, sum(served)::BIGINT AS served, sum(actual)::BIGINT AS actual
           FROM classes GROUP BY ALL)
SELECT *, served / sum(served) OVER (PARTITION BY model_version, month) AS served_share,
       actual / sum(actual) OVER (PARTITION BY model_version, month) AS actual_share
FROM counts
"""


def class_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per version and UTC month of scoring, over labeled rows: how often each
    class was served and how often it was the true class, with both shares --
    a drift check for the rare classes the specialists target."""
    rows = labeled_served(score_log(spark, tables_dir), ["scored_at"]).withColumn(
        "month", F.trunc(_utc_day("scored_at"), "month"))
    both = rows.select(
        "model_version", "month",
        F.expr("stack(2, result, 1L, 0L, label, 0L, 1L) AS (class, served, actual)"),
    )
    counts = both.groupBy("model_version", "month", "class").agg(
        F.sum("served").alias("served"), F.sum("actual").alias("actual"))
    w = Window.partitionBy("model_version", "month")
    return counts.withColumns({
        "served_share": F.col("served") / F.sum("served").over(w),
        "actual_share": F.col("actual") / F.sum("actual").over(w),
    })


VERSION_COMPARISON_SQL = _SERVED_SQL + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY model_version, batch, line_no
                                        ORDER BY scored_at DESC, score_id DESC) AS place FROM labeled),
latest AS (SELECT model_version, batch, line_no, result = label AS correct FROM ranked WHERE place = 1)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*)::BIGINT AS lines,
       count_if(a.correct AND b.correct)::BIGINT AS both_right,
       count_if(a.correct AND NOT b.correct)::BIGINT AS only_a_right,
       count_if(b.correct AND NOT a.correct)::BIGINT AS only_b_right,
       count_if(NOT a.correct AND NOT b.correct)::BIGINT AS none_right
FROM latest a JOIN latest b ON a.batch = b.batch AND a.line_no = b.line_no AND a.model_version < b.model_version
GROUP BY ALL
"""


def version_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two model versions on the labeled lines that both have scored: where are both, one or none right?

    The log is shuffled once, by line.  Each line then says which versions have scored it
    and which of them were right; as few such combinations exist, pairs are formed from
    their counts and not per line.  Repeated writes count once."""
    log = score_log(spark, tables_dir).where(F.col("label").isNotNull())
    rows = log.select("batch", "line_no", "model_version", F.struct("scored_at", "score_id").alias("at"),
                      (served_class() == F.col("label")).alias("right"))
    latest = rows.repartition("batch", "line_no").groupBy("batch", "line_no", "model_version").agg(
        F.max_by("right", "at").alias("right"))
    lines = latest.groupBy("batch", "line_no").agg(
        F.array_sort(F.collect_list(F.struct("model_version", "right"))).alias("versions"))
    alike = lines.where(F.size("versions") > 1).groupBy("versions").agg(F.count(F.lit(1)).alias("n"))
    first = alike.select("n", "versions", F.posexplode("versions").alias("k", "a"))
    pairs = first.select("n", "a", F.explode(F.slice("versions", F.col("k") + 2, F.size("versions"))).alias("b"))

    def lines_where(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    a, b = F.col("a.right"), F.col("b.right")
    return pairs.groupBy(F.col("a.model_version").alias("version_a"), F.col("b.model_version").alias("version_b")).agg(
        F.sum("n").alias("lines"), lines_where(a & b).alias("both_right"), lines_where(a & ~b).alias("only_a_right"),
        lines_where(b & ~a).alias("only_b_right"), lines_where(~a & ~b).alias("none_right"))


LEARNED_OVERRIDE_SQL = _SERVED_SQL + """,
known AS (SELECT * FROM labeled WHERE prediction4 IS NOT NULL AND prediction0 IS NOT NULL AND prediction3 IS NOT NULL),
counts AS (SELECT model_version, prediction, prediction4, prediction0, prediction3, result AS rule_class, label,
                  count_if(line_no % 5 <> 0) AS learn, count_if(line_no % 5 = 0) AS test FROM known GROUP BY ALL),
learned AS (SELECT * EXCLUDE (label, learn, test), sum(learn)::BIGINT AS learn_rows,
                   CASE WHEN sum(learn) > 0 THEN arg_max(label, learn * 10 - label) ELSE any_value(rule_class) END AS learned_class,
                   sum(test)::BIGINT AS test_rows FROM counts GROUP BY ALL)
SELECT learned.*, coalesce(sum(test) FILTER (WHERE label = learned.rule_class), 0)::BIGINT AS rule_correct,
       coalesce(sum(test) FILTER (WHERE label = learned_class), 0)::BIGINT AS learned_correct
FROM learned JOIN counts USING (model_version, prediction, prediction4, prediction0, prediction3) GROUP BY ALL
"""


def learned_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per combination of model outputs: the class that the fixed override serves, the class that was
    most often true on four fifths of the lines, and how often each is right on the other fifth."""
    outputs = ["model_version", "prediction", *SPECIALIST_COLUMNS]
    known = labeled_served(score_log(spark, tables_dir).dropna(subset=SPECIALIST_COLUMNS), ["line_no"])
    tested = F.pmod("line_no", F.lit(5)) == 0
    # A handful of counts per combination is all that is left of the log.
    counts = known.groupBy(*outputs, F.col("result").alias("rule_class"), "label").agg(
        F.count_if(~tested).alias("learn"), F.count_if(tested).alias("test"))
    combined = counts.groupBy(*outputs, "rule_class").agg(
        F.sum("learn").alias("learn_rows"), F.max_by("label", F.struct("learn", -F.col("label"))).alias("most"),
        F.sum("test").alias("test_rows"), F.map_from_entries(F.collect_list(F.struct("label", "test"))).alias("tests"))
    combined = combined.withColumn("learned_class", F.when(F.col("learn_rows") > 0, F.col("most")).otherwise(F.col("rule_class")))

    def correct(served: str) -> F.Column:
        return F.coalesce(F.try_element_at("tests", F.col(served)), F.lit(0)).alias(served.replace("class", "correct"))

    return combined.select(*outputs, "rule_class", "learn_rows", "learned_class", "test_rows",
                           correct("rule_class"), correct("learned_class"))
