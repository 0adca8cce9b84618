"""Versions of datasets: complete at every moment, and only changed partitions written."""

import pytest
from pyspark.sql import functions as F

from hiremap.sources import sinks, versions


def ids(df):
    return sorted(r.row_id for r in df.collect())


def test_a_dataset_may_replace_itself_and_keeps_its_versions(spark, tmp_path):
    target = str(tmp_path / "roster")
    spark.range(3).toDF("row_id").write.parquet(target)
    for _ in range(2):
        versions.replace(versions.read(spark, target).withColumn("row_id", F.col("row_id") + 10), target)
    assert [ids(versions.read(spark, target, version=v)) for v in (0, 1, 2, None)] == [[0, 1, 2], [10, 11, 12], [20, 21, 22], [20, 21, 22]]


@pytest.mark.parametrize("step", ["new_folder", "switch", "versions", "json.dumps", "uuid.uuid4"])
def test_a_writer_that_stops_at_any_step_leaves_the_version_before(spark, tmp_path, monkeypatch, step):
    target = str(tmp_path / "report")
    first, second = (spark.createDataFrame([(n,)], "row_id long") for n in (1, 2))
    sinks.write_sheets({"Job_List": first, "Methodology": first}, target)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken, pytest.raises(KeyboardInterrupt):
        broken.setattr(f"hiremap.sources.versions.{step}", stop)
        sinks.write_sheets({"Job_List": second, "Methodology": second}, target)
    assert [ids(sinks.read_sheet(spark, target, name)) for name in ("Job_List", "Methodology")] == [[1], [1]]


def test_a_sheet_that_fails_switches_nothing(spark, tmp_path):
    target = str(tmp_path / "report")
    good = spark.createDataFrame([(1,)], "row_id long")
    sinks.write_sheets({"Job_List": good, "Methodology": good}, target)
    with pytest.raises(Exception, match="boom"):
        sinks.write_sheets({"Job_List": good.selectExpr("row_id + 1 as row_id"), "Methodology": good.select(F.raise_error(F.lit("boom")))}, target)
    assert ids(sinks.read_sheet(spark, target, "Job_List")) == [1]


def test_only_changed_partitions_are_written(spark, tmp_path):
    target = str(tmp_path / "roster")
    spark.range(200).selectExpr("id as row_id", "cast(null as string) as status").write.parquet(target)
    rows = versions.read(spark, target)
    assert len(versions.update(rows, target, partitions=16)) == 16
    before = versions.manifest(spark, target)
    hired = versions.read(spark, target).withColumn("status", F.when(F.col("row_id") == 7, "Found"))
    changed = versions.update(hired, target, partitions=16)
    after = versions.manifest(spark, target)
    assert len(changed) == 1 and {name for name in after if after[name] != before[name]} == set(changed)
    assert [r.row_id for r in versions.read(spark, target).where("status = 'Found'").collect()] == [7]
    assert ids(versions.read(spark, target)) == list(range(200))
    assert versions.update(versions.read(spark, target), target, partitions=16) == [] and len(versions.versions(spark, target)) == 2
    versions.update(versions.read(spark, target).limit(0), target, partitions=16)
    assert ids(versions.read(spark, target)) == []
