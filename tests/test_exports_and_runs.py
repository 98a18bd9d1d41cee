"""Landing of export files, checks over releases, near-miss names and published runs."""

import csv
import io
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from plangap.operators.near_names import near_keys


def _files(spark, files):
    return spark.createDataFrame(files, "release int, file_name string, content string")


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_keys_finds_all_pairs(spark):
    draw = random.Random(3)
    texts = [["".join(draw.choice("abé") for _ in range(draw.randint(1, 9))) for _ in range(150)] for _ in range(2)]
    left, right = (spark.createDataFrame([(t,) for t in side], "key string") for side in texts)
    want = {(a, b, _distance(a, b)) for a in texts[0] for b in texts[1] if _distance(a, b) <= 2}
    got = [tuple(r) for r in near_keys(left, right).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_near_keys_does_not_broadcast_pieces(spark):
    names = spark.range(50).select(F.concat(F.lit("plant "), "id").alias("key"))
    pairs = near_keys(names, names)
    assert pairs.collect()
    assert "BroadcastHashJoin" not in pairs._jdf.queryExecution().executedPlan().toString()
