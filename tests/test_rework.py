"""Strict response bodies, wide interest frames, long chains and streams over folders of part files."""

import random
from datetime import date, datetime

import pytest

from reelpulse.operators.components import connected_components
from reelpulse.operators.interest import unpivot_interest_frames
from reelpulse.plans import models, streams
from reelpulse.schemas import INTEREST_FRAMES


def test_frames_keep_requested_keywords_that_came_back(spark):
    day, at = date(2026, 1, 1), datetime(2026, 1, 1, 5)
    frames = [
        (1, 1, day, at, ["", "b", "gone"], ["b", "", "other", "isPartial"], [(at, [1.0, 2.0, 3.0, 0.0]), (at, [None, 4.0, 5.0, 1.0])]),
        (2, 1, day, at, ["x"], [], []),
    ]
    got = unpivot_interest_frames(spark.createDataFrame(frames, INTEREST_FRAMES)).select("frame_id", "keyword", "score").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, "", 2.0), (1, "", 4.0), (1, "b", 1.0), (1, "b", None)], key=str)


def test_a_long_shuffled_chain_is_one_component(spark):
    order = list(range(700))
    random.Random(3).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (1000, 1001)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in order} | {1000: 1000, 1001: 1000}


def test_streams_read_folders_of_part_files(spark, sf001, tmp_path):
    for name in ("video_responses", "pairing_registry"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    got = streams.engagement_stream_ingest(spark, str(tmp_path)).count()
    assert got == models.ingest_video_engagement(spark, sf001).count() > 0
