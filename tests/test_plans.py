"""Physical plans: native expressions only in the accounting, filters and
column pruning at the scan, and a partial group limit before shuffles."""

from __future__ import annotations

import contextlib
import io

from conftest import data_root
from millwright.plans import changes, factory, snapshots


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_snapshot_runs_without_python(spark):
    text = plan_text(factory.production_snapshot(spark, str(data_root() / "sf0.001")))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_kind_filter_and_struct_pruning_reach_the_scan(spark):
    df = factory.ejector_rates(spark, str(data_root() / "sf0.001"))
    text = plan_text(df)
    assert "EqualTo(kind,ejector)" in text
    read_schema = text.split("ReadSchema:")[1].split("\n")[0]
    assert "launcher" in read_schema and "assembler" not in read_schema and "charge_spend" in read_schema


def test_latest_per_key_limits_before_the_shuffle(spark):
    df = changes.latest_per_key(spark, str(data_root() / "sf0.001"))
    assert "WindowGroupLimit" in plan_text(df)


def test_snapshot_diff_shuffles_the_last_two_versions_only(spark):
    text = plan_text(snapshots.snapshot_diff(spark, str(data_root() / "sf0.001")))
    # The tree lists the last step first.
    tree = text.split("\n\n")[0]
    assert tree.rindex("WindowGroupLimit") > tree.rindex("Exchange")


def test_frame_context_is_written_once_per_model(spark):
    folder = str(data_root() / "sf0.001")
    model = factory.FactoryModel(spark, folder)
    whole = model.shared_context
    assert model.shared_context is whole
    frames = spark.read.parquet(f"{folder}/games.parquet").select("game_id", "tick").limit(1)
    assert factory.FactoryModel(spark, folder, frames=frames).shared_context.count() == 1 < whole.count()


def test_contributions_scan_the_machines_four_times(spark):
    text = plan_text(factory.union_contributions(spark, str(data_root() / "sf0.001")))
    assert text.count("machines.parquet]") == 4
