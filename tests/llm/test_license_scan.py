"""Licence texts with much inserted, and the empty, repeated and very long texts of a corpus."""

import random

import pytest
from pyspark.sql import functions as F

from aidlens.llm import license_scan

SCHEMA = "doc_id long, text string, license string, coverage long"


def found_in(spark, texts):
    rows = spark.createDataFrame([(i, t, None, 0) for i, t in enumerate(texts)], SCHEMA)
    return [[(s.license, round(s.coverage, 2), s.start, s.end) for s in r.s]
            for r in rows.select("doc_id", license_scan.license_spans(F.col("text")).alias("s")).orderBy("doc_id").collect()]


def filler(count, seed=1):
    chance = random.Random(seed)
    return " ".join(chance.choice(["river", "stone", "the", "of", "lamp", "and", "software", "cloud"]) for _ in range(count))


@pytest.mark.parametrize("inserted", [210, 1_000, 20_000])
def test_insertions_of_any_length_lose_no_licence(spark, inserted):
    words = license_scan.TEXTS["MIT-text"].split(" ")
    text = " ".join([*words[:70], filler(inserted), *words[70:]])
    ((found,),) = found_in(spark, [text])
    assert found == ("MIT-text", 1.0, 0, len(text.rstrip(" \n.")))


def test_licence_in_the_gap_of_another(spark):
    words = license_scan.TEXTS["MIT-text"].split(" ")
    text = " ".join([*words[:70], filler(500), license_scan.TEXTS["ISC-text"], filler(500, 2), *words[70:]])
    assert {(name, share) for name, share, _, _ in found_in(spark, [text])[0]} == {("MIT-text", 1.0), ("ISC-text", 1.0)}


def test_far_scraps_of_a_notice_are_no_notice(spark):
    assert found_in(spark, [f"Released under the moon. {filler(400)} under the MIT", None, "", filler(100_000)]) == [[], [], [], []]


def test_repeated_licences_count_each(spark):
    text = license_scan.TEXTS["MIT-text"].strip()
    (found, again), none = found_in(spark, [f"{text}\n{filler(300)}\n{text}"] * 2), found_in(spark, [])
    assert [f[:2] for f in found] == [("MIT-text", 1.0)] * 2 and found[0][3] <= found[1][2] and again == found and none == []
