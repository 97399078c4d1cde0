"""Person histories against going through each person's records in order."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tributary.operators.versioned import VersionStore
from tributary.plans.ingest import bronze_ingest, person_latest_state
from tributary.plans.people import person_erasure, person_history, versions_of
from tributary.session import fresh_path


def test_versions_of_random_records(spark):
    rng, start, rows = random.Random(1), dt.datetime(2024, 3, 1), []
    for i in range(1500):
        key = rng.choice(["hot", "hot", "a", "b", " a", None])
        at = start + dt.timedelta(minutes=rng.choice([5, 30, 600]) * rng.randrange(40))
        rows.append((key, rng.choice(["X", "x", None]), rng.choice(["M", "M", "M", None]), at, rng.randrange(3), i))
    expected = []
    ordered = sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], *r[3:]))
    for key, records in groupby(ordered, key=lambda r: r[0]):
        runs = [list(run) for _, run in groupby(records, key=lambda r: r[1:3])]
        for k, run in enumerate(runs):
            end = runs[k + 1][0][3] if k + 1 < len(runs) else None
            expected.append((key, k + 1, run[0][1], run[0][2], run[0][3], end, len(run)))
    frame = spark.createDataFrame(rows, "ID string, Nome string, Sexo string, timestamp timestamp, partition int, offset long")
    got = versions_of(frame, "ID", ["Nome", "Sexo"], ["timestamp", "partition", "offset"])
    times = [F.col(c).cast("timestamp_ntz").alias(c) for c in ("valid_from", "valid_to")]
    assert sorted(map(tuple, got.select(*got.columns[:4], *times, "records").collect())) == sorted(expected)


def test_last_versions_are_the_latest_state(spark, sf0001):
    history = person_history(spark, sf0001)
    last = history.where("valid_to IS NULL").select("ID", "Nome", "Sexo")
    latest = person_latest_state(spark, sf0001).select("ID", "Nome", "Sexo")
    assert sorted(map(tuple, last.collect()), key=repr) == sorted(map(tuple, latest.collect()), key=repr)
    assert history.count() > last.count()


def test_an_erased_person_is_in_no_version_and_no_file(spark, monkeypatch):
    rows = [("1", "Ana"), ("2", "Bia"), ("2", "Bia"), (" 1", "Caio"), (None, "Davi")]
    store = VersionStore(spark, fresh_path(spark, "test-store")).initialize()
    store.create("person", spark.createDataFrame(rows, "ID string, Nome string"))
    store.append("person", spark.createDataFrame([("1", "Ana")], "ID string, Nome string"))  # nothing is left of this file
    store.update("person", F.col("Nome") == "Bia", {"Nome": F.lit("Bea")})
    store.append("person", spark.createDataFrame([("1", "Ane"), ("3", "Eva")], "ID string, Nome string"))
    store.create("other", spark.createDataFrame(rows, "ID string, Nome string"))
    ids = [r.snapshot_id for r in store.snapshots().where("table_name = 'person'").orderBy("committed_at").collect()]
    versions = lambda: [sorted(map(tuple, store.read_at("person", i).collect()), key=repr) for i in ids]
    expected = [[r for r in version if r[0] != "1"] for version in versions()]

    finish = VersionStore._finish_erasures
    calls = []

    def stopped(self, table):
        calls.append(table)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        finish(self, table)

    monkeypatch.setattr(VersionStore, "_finish_erasures", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        store.erase("person", F.col("ID") == "1")
    monkeypatch.undo()
    store.erase("person", F.col("ID") == "no such person")  # finishes the first erasure
    assert versions() == expected
    store.erase("person", F.col("ID") == "1")
    assert versions() == expected and store.read("other").count() == len(rows)
    files = spark.read.option("recursiveFileLookup", "true").schema("ID string, Nome string").parquet(f"{store.root}/changes/table_name=person")
    assert files.where("ID = '1'").isEmpty() and files.where("ID = '3'").count() == 1


def test_all_other_records_stay(spark, sf0001):
    before = bronze_ingest(spark, sf0001)
    after = person_erasure(spark, sf0001)
    assert before.where("ID = '7300451'").count() > 0 and after.columns == before.columns
    rest = before.where("ID IS NULL OR ID <> '7300451'")
    assert after.exceptAll(rest).isEmpty() and rest.exceptAll(after).isEmpty()
