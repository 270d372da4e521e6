"""Operators against brute force, exact round trips and held-out accuracy, on made-up rows."""

from __future__ import annotations

import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from canopy.llm import (
    checksums,
    common,
    licenses,
    near_duplicates,
    personal_data,
    quality,
    records,
    tokens,
    toxicity,
    warc,
)
from canopy.llm.configurations import pack_histogram


def _texts(n: int, words: int = 60, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(3000)}" for _ in range(words)) for _ in range(n)]


def test_configurations_hold_every_piece_in_nearly_the_fewest_sequences():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 1025, 20_000)
    packed, total = Counter(), 0
    for times, held in pack_histogram(Counter(lengths.tolist()), 1024):
        assert sum(length * n for length, n in held.items()) <= 1024
        total += times
        packed.update({length: times * n for length, n in held.items()})
    assert packed == Counter(lengths.tolist())
    assert total <= 1.01 * max(lengths.sum() / 1024, (lengths > 512).sum())


def test_crc32c_of_a_known_string():
    assert checksums.crc32c([b"123456789", b"123456789" * 100])[0] == 0xE3069283


def test_encoder_gives_the_tokenizer_s_ids():
    encoder = tokens.encoder(tokens.tokenizer_file())
    odd = [" a  b\n\n c\t\td \n", "", "a\nÉ.", "Í, x", "it's John's\x1c!", "<|endoftext|> 1 2  3", "a\r\nb,. c..", "\xa0a \xa0 b"]
    plain = encoder.tokenizer.encode_batch(odd, add_special_tokens=False)
    assert encoder.encode(odd) == [np.array(e.ids, "<u4").tobytes() for e in plain]


def test_damaged_records_are_refused(spark, scratch):
    docs = spark.createDataFrame(list(enumerate(_texts(20))), "doc_id long, text string")
    files = records.write_records(docs, f"{scratch}/records", tokens.tokenizer_file(), end_id=0)
    read = records.read_records(files).collect()
    assert [r["doc_id"] for r in sorted(read, key=lambda r: r["doc_id"])] == list(range(20))
    path = files.first()["path"]
    with open(path, "r+b") as file:
        file.seek(40)
        file.write(b"\x01\x02")
    with pytest.raises(Exception, match="damaged record"):
        records.read_records(files).collect()


def test_archives_hold_equal_payloads_once(spark, scratch):
    long, short = "p" * 1500, "q"
    rows = [(1, "u", long), (2, "u", long), (9, None, long), (3, "u", short), (4, "u", short), (5, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    read = warc.read_archives(warc.write_archives(pages, f"{scratch}/warc"), with_payload=True).collect()
    found = {r["page_id"]: (r["record_type"], r["refers_to"], r["payload_bytes"], r["payload"]) for r in read}
    assert found[1] == found[2] == ("revisit", 9, 1500, None)
    assert found[9] == ("response", None, 1500, long.encode())
    assert found[3][0] == found[4][0] == "response" and found[5][2:] == (0, b"")


def _changed(text: str, rng: random.Random, times: int) -> str:
    words = text.split()
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def _groups(texts: list[str]) -> dict[int, int]:
    """The smallest text reachable from each over links, from all pairs."""
    hashes = common.word_hashes()
    sets = [set(common.shingles(hashes(t.encode().split()), 2).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return dict(enumerate(group))


def test_groups_match_brute_force_in_a_chain_of_copies(spark):
    rng, texts = random.Random(2), _texts(60)
    for _ in range(150):  # each copy changes the one before a little
        texts.append(_changed(texts[-1], rng, 1))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, shingle_words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == _groups(texts)


def test_groups_match_brute_force_around_one_text(spark, monkeypatch):
    # without first offers, all links must come from the search by differences
    monkeypatch.setattr(near_duplicates, "_offered", lambda members, turn: spark.createDataFrame([], "a long, b long"))
    monkeypatch.setattr(near_duplicates, "TURNS", 1)
    monkeypatch.setattr(near_duplicates, "LARGE", 8)
    rng, base = random.Random(6), _texts(1, words=120)[0]
    texts = [_changed(base, rng, rng.randrange(1, 16)) for _ in range(250)]
    texts += [_changed(rng.choice(texts[:250]), rng, rng.randrange(1, 9)) for _ in range(150)]  # copies that share changes
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, shingle_words=2).collect()
    expected = _groups(texts)
    assert 3 < len(set(expected.values())) < 300
    assert {r["doc_id"]: r["component_id"] for r in found} == expected


def test_signature_of_a_long_text_takes_little_memory():
    found, multipliers = np.arange(1, 100_001, dtype=np.uint64), np.arange(1, 321, 2, dtype=np.uint64)[:, None]
    tracemalloc.start()
    near_duplicates._signature(found, multipliers)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10_000_000


def test_python_functions_get_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    texts = spark.range(0, 200, numPartitions=1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    found = common.written(texts.mapInArrow(sizes, "n long, size long"), "sizes").collect()
    assert sum(r["n"] for r in found) == 200
    assert max(r["size"] for r in found) < 5_000_000
    assert spark.conf.get(setting) == before


def test_rows_that_repeat_an_id_are_told_apart(spark):
    first, second, third = _texts(3)
    rows = [(7, first), (7, first), (5, second), (5, third), (4, third), (None, first), (6, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in near_duplicates.without_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(7, first), (5, second), (4, third), (6, None), (6, "")], key=str)


def test_templates_allow_only_marked_changes():
    template = licenses.Template("[this work is] licensed under a {2} license version 3")
    words = "x licensed under a very free license version 3 y".encode().split()
    assert template.matches(words) == [(1, 9)]
    assert template.matches("licensed under a very very free license version 3".encode().split()) == []
    assert template.matches("licensed under a license version 2".encode().split()) == []


def _filled(wording: str) -> str:
    """A template's text without its optional parts, with a name in each replaceable one."""
    return re.sub(r"\{\d+\}", "Some Holder", re.sub(r"\[[^\]]*\]", "", wording))


def test_licence_texts_need_all_their_wording():
    templates = {label: [licenses.Template(w) for w in wordings] for label, wordings in licenses.TEMPLATES.items()}
    labels = lambda text: licenses._scan(text.encode(), templates)[5]
    for label in ("mit", "bsd-2-clause", "bsd-3-clause", "isc"):
        text = _filled(licenses.TEMPLATES[label][-1])
        assert labels(f"Words before. {text.upper()}, and after") == label
        words = text.split()
        assert labels(" ".join(words[: len(words) // 2])) == ""
        assert labels(" ".join([*words[:20], "never", *words[20:]])) == ""  # other conditions


def test_limits_follow_each_group_s_texts(spark):
    def rows(source, n, spread, start):
        # word lengths vary more in one source than in the other; no quartile lies between two lengths
        return [(start + k, " ".join(["w" * (6 + 4 * (k % spread))] * 3), "en", source) for k in range(n)]

    texts = rows("even", 2000, 1, 0) + rows("varied", 2000, 5, 2000) + rows("small", 10, 5, 4000)
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    measured = quality.count_features(docs).withColumns(quality._measures())
    high = {r["of_source"]: r["word_length_high"] for r in quality.thresholds(measured).collect()}
    assert high["even"] + 5 < high["small"] < high["varied"]


def test_unusual_documents_are_rejected_and_others_kept(spark):
    texts = _texts(300) + [t.upper().replace("W", "WORD") for t in _texts(3, seed=5)]
    docs = spark.createDataFrame([(k, t, "en", "web") for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    judged = quality.judge(quality.count_features(docs)).collect()
    assert {r["doc_id"] for r in judged if not r["usual"]} == {300, 301, 302}


def test_personal_data_places(spark):
    # made-up addresses, numbers and credentials
    text = "é a.b@c.de_x 1.2.3.4 999.1.1.1 or 4111 1111 1111 1111 +1 (414) 555-7134 password=3d4bc476f7469ffa8a"
    docs = spark.createDataFrame([(k, text) for k in range(5)] + [(5, None)], "doc_id long, text string")
    masked = [r["text"] for r in personal_data.mask_personal_data(docs).collect()]
    assert masked[0] == "é [email]_x [ip] 999.1.1.1 or [card] [phone] password=[secret]" and masked[5] is None


def test_personal_data_in_very_long_texts(spark):
    # made-up addresses: one with very many parts, and very many in one text
    deep = "a@b" + ".c" * 200_000
    many = " ".join(f"user{k}@mail.example said" for k in range(50_000))
    docs = spark.createDataFrame([(1, f"x {deep} y"), (2, many)], "doc_id long, text string").repartition(2)
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert masked == {1: "x [email] y", 2: " ".join(["[email] said"] * 50_000)}


def test_phrases_are_counted_in_long_texts():
    words = ("under the mit license " * 100_000 + "cc by nc").split()
    found = licenses._scan(" ".join(words).encode(), {})
    assert found[:5] == (400_003, 100_001, 0, 400_000, "cc-by-nc,mit")


def test_toxicity_on_texts_not_learnt_from():
    # harmless made-up words stand for insults
    rng, texts = random.Random(4), _texts(900)
    labels = [k % 3 == 0 for k in range(900)]
    texts = [f"{t[:150]} {rng.choice(['grumblefoo', 'snarkle', 'blorptoad'])} {t[150:]}" if y else t for t, y in zip(texts, labels)]
    model = toxicity.train([t.encode() for t in texts[:600]], [int(y) for y in labels[:600]])
    right = [(model.score(t.encode()) >= toxicity.TOXIC_FROM) == y for t, y in zip(texts[600:], labels[600:])]
    assert np.mean(right) > 0.97


def test_toxicity_scores_are_shares_among_all_labelled_texts(spark, monkeypatch):
    # nothing in these texts tells their labels, and the sample holds as many of each
    monkeypatch.setattr(toxicity, "SAMPLE", {1: 60, 0: 60})
    texts = _texts(1200)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 10 == 0)) for k in range(1200)], "doc_id long, toxic int")
    model = toxicity.train(*toxicity.labelled_sample(docs, labels))
    assert 0.05 < np.mean([model.score(t.encode()) for t in texts]) < 0.2


def test_encoder_splits_punctuation_from_letters():
    encoder = tokens.Encoder(tokens.tokenizer_file())
    words = ["w orange", "orange,", "orange!!", "orange###", "orange's", "orange'", "(orange)", "orange.'s", "orange-", "oran\u00e9e$$$."]
    assert encoder.encode(words + [f"x {w}" for w in words]) == [encoder._plain(w) for w in words + [f"x {w}" for w in words]]


def test_remainder_splits_by_the_id_s_text(spark):
    rows = spark.range(20).select("id", common.remainder("id", 10).alias("r")).collect()
    assert all(r["r"] == zlib.crc32(str(r["id"]).encode()) % 10 for r in rows)
