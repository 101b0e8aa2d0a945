"""Run files delivered in folders: imports add up, repeated files replace their version, broken ones are skipped."""

from __future__ import annotations

import datetime as dt

from tidemark.sources import run_metrics

HEADER = "Horizon,MSE,RMSE,MAE,R2"


def test_imports_accumulate_and_skip_unreadable_files(spark, tmp_path):
    # Made-up deliveries, with files that are deliberately damaged.
    def deliver(folder, **files):
        (tmp_path / folder).mkdir()
        for stamp, text in files.items():
            (tmp_path / folder / f"seq2seq_evaluation_results_{stamp.strip('_')}.csv").write_text(text)
        return run_metrics.import_run_files(spark, str(tmp_path / folder), str(tmp_path / "store"))

    first = f"{HEADER}\n1d,0.1,0.2,0.3,\n1d,0.1,0.2,0.3,\n"
    assert deliver("a", _20250101_120000=first, _20250102_120060=f"{HEADER}\r\n3d,1e-17,2,3,-4\r\n") == []
    skipped = deliver("b", _20250101_120000=f"{HEADER}\n7d,9,9,9,9\n", _cut=f"{HEADER}\n1d,0.1,x", _header=HEADER, _page="<html>\n</html>")
    assert skipped == [f"seq2seq_evaluation_results_{name}.csv" for name in ("cut", "header", "page")]
    stored = {tuple(r)[1:] for r in run_metrics.imported_runs(spark, str(tmp_path / "store")).collect()}
    assert stored == {
        ("20250101_120000", dt.datetime(2025, 1, 1, 12), "7d", 9.0, 9.0, 9.0, 9.0),
        ("20250102_120060", None, "3d", 1e-17, 2.0, 3.0, -4.0),
    }
    parsed = run_metrics.read_run_files(spark, str(tmp_path / "a")).where("file_name like '%120000.csv'").first()
    assert [tuple(r)[:5] for r in parsed.rows] == [("1d", 0.1, 0.2, 0.3, None)] * 2


def test_many_runs_share_files_and_folders_of_single_runs_are_still_read(spark, tmp_path):
    store = str(tmp_path / "store")
    old = spark.createDataFrame([("1d", 1.0, 1.0, 1.0, 1.0, "0", version) for version in ("20240101_120000", "a b%c+d:e", None, "v0")], run_metrics.STORE_SCHEMA)
    old.write.partitionBy("version").parquet(store)
    before = len(list((tmp_path / "store").rglob("*.parquet")))
    runs = spark.range(200).selectExpr("concat('v', id) version", "'1d' horizon", *[f"double(id) {c}" for c in run_metrics.METRIC_COLUMNS])
    found = {r.version: r.mse for r in run_metrics.append_runs(runs, store).collect()}
    assert found == {"20240101_120000": 1.0, "a b%c+d:e": 1.0, None: 1.0} | {f"v{i}": float(i) for i in range(200)}
    assert len(list((tmp_path / "store").rglob("*.parquet"))) - before <= 8
