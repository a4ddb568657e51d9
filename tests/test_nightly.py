"""Tables that are published together, and the nightly harvest that uses them."""

import os

import pytest

from listing_lake.operators.publish import Publication
from listing_lake.plans import nightly
from listing_lake.sources.captures import read_captures, validate_captures


def test_publication(spark, tmp_path):
    lake = Publication(spark, str(tmp_path / "lake"))

    def rows(*values):
        return lambda: spark.createDataFrame([(v,) for v in values], "v int")

    def fail():
        raise RuntimeError("made up for the test")

    def held(table):
        return sorted(r[0] for r in lake.read(table).collect())

    with pytest.raises(RuntimeError):
        lake.publish({"ads": rows(1), "bad": fail}, {})
    assert lake.read("ads") is None
    assert lake.publish({"ads": rows(1, 1, 2), "none": rows()}, {"marks": rows(5)}) == {"ads": 3, "none": 0, "marks": 1}
    assert lake.publish({"ads": rows(1, 1, 2)}, {"marks": rows(5)})["ads"] == 3
    assert (held("ads"), held("none"), held("marks")) == ([1, 1, 2], [], [5])
    with pytest.raises(RuntimeError):
        lake.publish({"ads": rows(7)}, {"marks": fail})
    lake.publish({"ads": rows(1, 1, 1, 3)}, {"marks": rows(6)})
    assert (held("ads"), held("marks")) == ([1, 1, 1, 2, 3], [6])


def test_two_runs_that_end_together(spark, tmp_path):
    lake = Publication(spark, str(tmp_path / "lake"))

    def overtaken():
        lake.publish({"ads": lambda: spark.range(2)}, {})
        return spark.range(5)

    with pytest.raises(Exception, match="[Ee]xist"):
        lake.publish({"ads": overtaken}, {})
    assert lake.read("ads").count() == 2


def test_second_night_adds_nothing(spark, data_dir, tmp_path):
    base, root = os.path.join(data_dir, "sf0.001"), str(tmp_path / "night")
    first = {r["load"]: r["rows"] for r in nightly.run_night(spark, base, root).collect()}
    assert len(first) == len(nightly.LOADS) and sum(first.values())
    lake = Publication(spark, root)
    assert {name: lake.read(name).count() for name in first} == first
    states = {name: lake.read(name).count() for name in nightly.new_states(spark, base)}
    rejects = lake.read("quarantine")
    assert rejects.filter("load IS NULL OR reason IS NULL").isEmpty() and not rejects.isEmpty()
    again = {r["load"]: r["rows"] for r in nightly.run_night(spark, base, root).collect()}
    assert again == first == {name: lake.read(name).count() for name in first}
    assert {name: lake.read(name).count() for name in states} == states


def test_rejects_are_picked_without_repeating_the_checks(spark, data_dir):
    rejected = validate_captures(read_captures(spark, os.path.join(data_dir, "sf0.001"))).filter("NOT accepted")
    plan = rejected._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if line.strip(" :+-").startswith("Filter")]
    assert filters and not any("json" in line for line in filters)


def test_loads_read_only_their_own_pages(spark, data_dir, tmp_path):
    base, copy = os.path.join(data_dir, "sf0.001"), str(tmp_path / "tables")
    nightly.snapshot(spark, base, copy)
    for table in nightly.CAPTURES:
        old, new = (read_captures(spark, folder, table=table) for folder in (base, copy))
        assert old.count() == new.count()
        assert old.drop("body", "meta").exceptAll(new.select(old.drop("body", "meta").columns)).isEmpty()
    files = read_captures(spark, copy, ["baix"], ["list"]).select("_metadata.file_path").distinct().collect()
    assert files and all("/source=baix/kind=list/" in f.file_path for f in files)
