"""Streaming and incremental ingestion end equal to one-shot ingestion,
whatever the arrival order, split or restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from canopy.plans import incremental, ingestion
from canopy.streaming import confusion, ingest, upsert
from tests.compare import rows as norm_rows


def _same(a, b, cols):
    return norm_rows(a.select(*cols).toPandas(), cols) == norm_rows(b.select(*cols).toPandas(), cols)


def _drop_files(df, folder: str, name: str, parts: int, order) -> None:
    """Write ``df`` as ``parts`` single files named ``<name>-<i>.parquet`` in ``folder``, in ``order``."""
    import glob
    import os
    import shutil
    import tempfile

    os.makedirs(folder, exist_ok=True)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        staging = tempfile.mkdtemp(prefix="arrival-") + "/out"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(staging)
        shutil.copy(glob.glob(f"{staging}/part-*.parquet")[0], f"{folder}/{name}-{i}.parquet")


@pytest.fixture(scope="module")
def shuffled_sources(spark, sf001, tmp_path_factory):
    """The sf0.01 raw tables re-delivered as many files: training by arrival
    time (late files included), labels newest first, test lines at random."""
    root = str(tmp_path_factory.mktemp("arrivals"))
    first, second = f"{root}/first", f"{root}/second"
    for folder, keep in ((first, F.col("received_at") < F.lit("2026-07-01").cast("timestamp")),
                         (second, F.col("received_at") >= F.lit("2026-07-01").cast("timestamp"))):
        train = spark.read.parquet(f"{sf001}/train_lines.parquet").where(keep)
        labels = spark.read.parquet(f"{sf001}/label_lines.parquet").where(keep)
        test = spark.read.parquet(f"{sf001}/test_lines.parquet").where(keep)
        tag = folder[-5:]  # file names must differ between deliveries
        _drop_files(train, folder, f"train-{tag}", 3, ["received_at", "batch"])
        _drop_files(labels, folder, f"labels-{tag}", 3, [F.desc("received_at"), "batch"])
        _drop_files(test, folder, f"test-{tag}", 3, [F.rand(5)])
    return first, second


def test_streaming_training_with_restart(spark, sf001, shuffled_sources, scratch):
    first, second = shuffled_sources
    out = scratch + "/stream"
    # Phase 1: only the first deliveries exist; phase 2 restarts on the same
    # checkpoint with the remaining ones.  Label files are ordered newest first,
    # so labels often arrive before their features.
    import shutil

    src = scratch + "/src"
    for folder in (first, second):
        shutil.copytree(folder, src, dirs_exist_ok=True)
        ingest.ingest_training_stream(
            spark, ingest.raw_line_stream(spark, src, "train-*.parquet", "features", 1),
            ingest.raw_line_stream(spark, src, "labels-*.parquet", "labels", 1), out)
    got = upsert.training_table(spark, out + "/ingested")
    want = ingestion.ingest_training_set(spark, sf001)
    assert _same(got, want, ["batch", "line_no", "label", "features"])
    rejected = ingestion.rejected_lines(spark, sf001).where("source <> 'test'")
    assert _same(upsert.quarantine(spark, out + "/quarantine"), rejected, ["source", "batch", "line_no", "reason"])
    # A rerun with nothing new changes nothing.
    ingest.ingest_training_stream(
        spark, ingest.raw_line_stream(spark, src, "train-*.parquet", "features", 1),
        ingest.raw_line_stream(spark, src, "labels-*.parquet", "labels", 1), out)
    assert _same(upsert.training_table(spark, out + "/ingested"), want, ["batch", "line_no", "label", "features"])


def test_streaming_test_lines_and_scores(spark, sf001, shuffled_sources, scratch):
    import shutil

    from canopy.plans.model_store import multiclass_on_observations
    from canopy.plans.scoring import score_test_multiclass

    first, second = shuffled_sources
    src, out = scratch + "/src", scratch + "/stream"
    model = multiclass_on_observations(spark, sf001)
    for folder in (second, first):  # newer files first: older copies arrive late
        shutil.copytree(folder, src, dirs_exist_ok=True)
        ingest.ingest_test_stream(spark, ingest.raw_line_stream(spark, src, "test-*.parquet", "test", 2), out, model)
    got = upsert.test_table(spark, out + "/ingested")
    assert _same(got, ingestion.ingest_test_set(spark, sf001), ["batch", "line_no", "features"])
    rejected = ingestion.rejected_lines(spark, sf001).where("source = 'test'")
    assert _same(upsert.quarantine(spark, out + "/quarantine"), rejected, ["source", "batch", "line_no", "reason"])
    preds = spark.read.schema(ingest.PREDICTION_STATE_SCHEMA).parquet(out + "/predictions").where("reason IS NULL")
    assert _same(preds, score_test_multiclass(spark, sf001), ["batch", "line_no", "prediction"])


def test_quarantine_follows_every_increment(spark, scratch):
    # made-up deliveries: (source, batch, line, text, day), and what is in quarantine after each
    good = ";".join(["1"] * 180)
    steps = [
        ([("f", "a", 1, good, 1), ("f", "a", 2, "1;2", 1)], {("features", 1, "unpaired"), ("features", 2, "unpaired")}),
        ([("l", "a", 1, "3", 1), ("l", "a", 2, "3", 1), ("l", "a", 3, "3", 1)],
         {("features", 2, "width"), ("labels", 3, "unpaired")}),
        ([("f", "a", 1, good, 2), ("f", "a", 2, good, 2), ("f", "a", 3, good, 2)], set()),  # all are mended
        ([("f", "a", 1, "x", 1)], set()),  # an older copy comes late
        ([("l", "a", 1, "9", 3)], {("features", 2, "unpaired"), ("features", 3, "unpaired"), ("labels", 1, "not_class")}),
    ]
    src, out = f"{scratch}/src", f"{scratch}/out"
    for number, (lines, expected) in enumerate(steps):
        rows = [(s, b, n, t, dt.datetime(2026, 5, day, tzinfo=dt.timezone.utc)) for s, b, n, t, day in lines]
        arrived = spark.createDataFrame(rows, "source string, batch string, line_no long, text string, received_at timestamp")
        for source in ("f", "l"):
            _drop_files(arrived.where(F.col("source") == source).drop("source"), src, f"{source}{number}", 1, ["line_no"])
        ingest.ingest_training_stream(spark, ingest.raw_line_stream(spark, src, "f*.parquet", "features"),
                                      ingest.raw_line_stream(spark, src, "l*.parquet", "labels"), out)
        found = upsert.quarantine(spark, f"{out}/quarantine").collect()
        assert {(r.source, r.line_no, r.reason) for r in found} == expected and len(found) == len(expected)


def test_streaming_confusion_counts_drop_late_repeats(spark, sf001, scratch):
    import shutil

    log = spark.read.parquet(f"{sf001}/score_log.parquet")
    src = scratch + "/src"
    _drop_files(log, scratch + "/all", "log", 1, ["score_id"])
    # The same rows again, much later in the stream: retried writes.
    _drop_files(log.where(F.pmod("score_id", F.lit(3)) == 0), scratch + "/late", "late", 1, ["score_id"])
    out = scratch + "/out"
    for folder in ("all", "late"):
        shutil.copytree(f"{scratch}/{folder}", src, dirs_exist_ok=True)
        target = confusion.confusion_count_stream(spark, confusion.score_log_stream(spark, src, "*.parquet"), out)
    from canopy.plans.monitoring import confusion_matrix

    assert _same(spark.read.parquet(target), confusion_matrix(spark, sf001).where("n > 0"),
                 ["model_version", "label", "prediction", "n"])


@pytest.mark.parametrize("cutoff", [dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc),
                                    dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)])
def test_incremental_merge_is_cutoff_independent(spark, sf001, scratch, cutoff):
    feats = spark.read.parquet(f"{sf001}/train_lines.parquet")
    labels = spark.read.parquet(f"{sf001}/label_lines.parquet")
    got = incremental.merge_in_increments(spark, feats, labels, scratch, cutoff)
    want = ingestion.ingest_training_set(spark, sf001)
    assert _same(got, want, ["batch", "line_no", "label", "features"])
    # Rerunning either increment changes nothing.
    assert not incremental.apply_increment(spark, feats, labels, scratch, "1")
    assert _same(incremental.merge_in_increments(spark, feats, labels, scratch, cutoff), want,
                 ["batch", "line_no", "label", "features"])


def test_streaming_class_mix_matches_batch(spark, sf001, scratch):
    import shutil

    from canopy.plans.monitoring import class_mix_by_month
    from canopy.streaming import class_mix

    log = spark.read.parquet(f"{sf001}/score_log.parquet")
    _drop_files(log, scratch + "/all", "log", 2, ["scored_at"])
    # Retried writes arriving in a later file.
    _drop_files(log.where(F.pmod("score_id", F.lit(4)) == 1), scratch + "/late", "late", 1, ["score_id"])
    src, out = scratch + "/src", scratch + "/out"
    for folder in ("all", "late"):
        shutil.copytree(f"{scratch}/{folder}", src, dirs_exist_ok=True)
        target = class_mix.class_mix_stream(spark, confusion.score_log_stream(spark, src, "*.parquet", 1), out)
    cols = ["model_version", "month", "class", "served", "actual", "served_share", "actual_share"]
    assert _same(class_mix.with_shares(spark.read.parquet(target)), class_mix_by_month(spark, sf001), cols)


def test_landing_reads_only_touched_batches_and_replays_idempotently(spark, scratch):
    import datetime as _dt

    ts = _dt.datetime(2026, 5, 1, tzinfo=_dt.timezone.utc)
    # Made-up batch names; one needs escaping in a folder name.
    rows = spark.createDataFrame(
        [("features", "b:1 50%", 1, "x", ts), ("features", "b:1 50%", 2, "y", ts), ("labels", "plain", 1, "2", ts)],
        "source string, batch string, line_no bigint, text string, received_at timestamp")
    landing = scratch + "/landing"
    upsert.land(rows, landing, "7")
    upsert.land(rows, landing, "7")  # a replayed increment rewrites, never adds
    touched = spark.createDataFrame([("b:1 50%",)], "batch string")
    got = upsert.read_landing(spark, landing, touched).orderBy("line_no").collect()
    assert [(r.batch, r.line_no, r.text, r.increment) for r in got] == [("b:1 50%", 1, "x", "7"), ("b:1 50%", 2, "y", "7")]
    both = upsert.read_landing(spark, landing, upsert.touched_batches(rows))
    assert both.count() == 3


def test_every_batch_name_survives_landing(spark, scratch):
    import datetime as _dt

    ts = _dt.datetime(2026, 5, 1, tzinfo=_dt.timezone.utc)
    # Made-up batch names: an empty one, and characters that folder names can't hold.
    names = ["", "plain-1", "a:b", "50%", "x=y", "q?", "sl/ash", "br[ack]ets", "hat^", "quote'\"", "tab\tx", "sp ace"]
    rows = spark.createDataFrame([("features", n, 1, "1", ts) for n in names],
                                 "source string, batch string, line_no bigint, text string, received_at timestamp")
    upsert.land(rows, scratch + "/landing", "1")
    got = upsert.read_landing(spark, scratch + "/landing", upsert.touched_batches(rows))
    assert sorted(r.batch for r in got.collect()) == sorted(names)


def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch):
    for name in ("test_lines", "score_log"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        table.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job, keys in ((ingest.streaming_ingest_test, ["batch", "line_no"]),
                      (confusion.streaming_confusion_counts, ["model_version", "label", "prediction", "n"])):
        folder, single = (sorted(map(tuple, job(spark, d).select(*keys).collect())) for d in (scratch, sf0001))
        assert folder and folder == single


def test_outputs_follow_a_table_that_changes_in_place(spark, sf0001, scratch):
    from canopy.plans.ingestion import ingest_test_set

    lines = spark.read.parquet(f"{sf0001}/test_lines.parquet").persist()
    lines.where("line_no <= 1").write.parquet(f"{scratch}/test_lines.parquet")
    before = ingest_test_set(spark, scratch).count()
    lines.where("line_no > 1").write.mode("append").parquet(f"{scratch}/test_lines.parquet")
    assert ingest_test_set(spark, scratch).count() == ingest_test_set(spark, sf0001).count() > before
