"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from canopy.plans import ingestion, monitoring
from canopy.sources import raw_lines
from canopy.sources.tables import label_lines, train_lines


def plan_of(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", ["confusion_matrix", "confusion_matrix_pct", "per_class_metrics",
                                  "evaluation_report", "confusion_top_pairs"])
def test_reports_scan_the_log_once(spark, sf001, name):
    plan = plan_of(getattr(monitoring, name)(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "SortAggregate" not in plan  # de-duplication is a hash aggregate


def test_report_prunes_columns_and_pushes_filters(spark, sf001):
    plan = plan_of(monitoring.confusion_matrix(spark, sf001))
    assert "PushedFilters: [IsNotNull(label)" in plan
    assert "labeled_at" not in plan and "scored_at" not in plan


def test_latest_copy_avoids_a_window_over_batches(spark, sf001):
    plan = plan_of(raw_lines.latest_copies(train_lines(spark, sf001)))
    assert "Window" not in plan
    assert "LeftSemi" in plan


def shuffled_texts(spark, df) -> list[str]:
    """The keys of each exchange that carries raw text, when nothing is broadcast."""
    out = io.StringIO()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with contextlib.redirect_stdout(out):
            df.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    found = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*?), \d+\)", out.getvalue())
    assert found
    # Half-made aggregates carry the text as the value that goes with the latest arrival.
    return [re.sub(r"#\d+L?", "", keys) for columns, keys in found if re.search("text|body|valueWith", columns)]


def test_pairing_shuffles_each_text_once_by_line(spark, sf001):
    pairs = raw_lines.pair_training_lines(train_lines(spark, sf001), label_lines(spark, sf001))
    assert shuffled_texts(spark, pairs) == ["batch, line_no"] * 2


def test_resent_batches_shuffle_no_text(spark, sf001):
    assert shuffled_texts(spark, ingestion.resent_batches(spark, sf001)) == []


def test_nonfinite_lines_are_filtered_before_any_shuffle(spark, sf001):
    plan = plan_of(ingestion.nonfinite_values(spark, sf001))
    # Children print below their parents: the search for names stands right over the scan.
    assert all("Exchange" not in part.split("FileScan")[0] for part in plan.split("RLIKE")[1:])


def test_scoring_applies_models_before_the_sort_shuffle(spark, sf001):
    from canopy.plans.model_store import ensemble_on_observations
    from canopy.plans.scoring import test_rows

    scored = ensemble_on_observations(spark, sf001).transform(test_rows(spark, sf001))
    plan = plan_of(scored.orderBy("batch", "line_no").select("result"))
    exchange = plan.index("Exchange rangepartitioning")
    # Children print below their parents: the model stages run under the exchange.
    assert plan.index("UDF(", exchange) > exchange
    assert "UDF(" not in plan[:exchange]
