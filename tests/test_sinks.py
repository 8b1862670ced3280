"""Round trips of every sink: JSON manifests, Parquet exports, snapshots, CSV files."""

import datetime
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from peerscore.operators.labels import with_column_metadata
from peerscore.schemas import LOG_COLUMNS
from peerscore.sources import log_lines as ll
from peerscore.sources import publish as pub
from peerscore.sources.manifest import MANIFEST_COLUMNS, read_json_arrays, write_json_arrays

from helpers import rows_of


def test_manifest_json_round_trip(spark, small_dir, scratch):
    m = spark.read.parquet(os.path.join(small_dir, "player_manifest.parquet")).select(*MANIFEST_COLUMNS)
    # made-up extra entries: empty time, NULL time, braces and non-ASCII letters
    extra = spark.createDataFrame(
        [("x1", "Jörn-Ålvik", "u", "https://h/{season}/x", ""), ("x2", "Ö", "u", "v", None)],
        ", ".join(f"{c} string" for c in MANIFEST_COLUMNS),
    )
    data = m.unionByName(extra).repartition(3)
    write_json_arrays(data, f"{scratch}/m.json")
    back = read_json_arrays(spark, f"{scratch}/m.json")
    assert rows_of(back) == rows_of(data)
    first = [f for f in os.listdir(f"{scratch}/m.json") if f.endswith(".txt")][0]
    with open(f"{scratch}/m.json/{first}", encoding="utf-8") as fh:
        text = fh.read().strip()
    assert text.startswith("[") and text.endswith("]")


def test_snapshot_history_is_never_overwritten(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    t1 = datetime.datetime(2026, 6, 1, 12, 0, 0, tzinfo=datetime.timezone.utc)
    out = pub.publish_snapshot(spark, {"t": df}, scratch, t1).first()
    assert out["history_path"] == "history/20260601T120000Z/t.parquet" and out["row_count"] == 2
    with pytest.raises(Exception):
        pub.publish_snapshot(spark, {"t": df}, scratch, t1)
    df2 = df.where("id = 1")
    pub.publish_snapshot(spark, {"t": df2}, scratch, t1 + datetime.timedelta(seconds=1))
    assert rows_of(spark.read.parquet(f"{scratch}/latest/t.parquet")) == rows_of(df2)
    assert rows_of(spark.read.parquet(f"{scratch}/{out['history_path']}")) == rows_of(df)


def test_export_and_filtered_read(spark, scratch):
    df = spark.createDataFrame(
        [("a", "X", 40, 75.0), ("b", "Brook & Vale", 3, None), ("c", "Y", 10, 90.0), ("d", None, 50, 60.0)],
        "goalkeeper string, team string, matches_played bigint, save_pct double",
    )
    rep = pub.export_tables(spark, {"fact": df}, scratch).first()
    assert rep["row_count"] == 4 and rep["path"] == "fact.parquet"
    flt = [[("matches_played", ">=", 30), ("save_pct", ">", 70)], [("team", "==", "Brook & Vale")], [("goalkeeper", "in", ["c"])]]
    got = pub.read_filtered(spark, f"{scratch}/fact.parquet", flt)
    assert sorted(r["goalkeeper"] for r in got.collect()) == ["a", "b", "c"]
    assert "PushedFilters" in got._jdf.queryExecution().executedPlan().toString()
    assert pub.read_filtered(spark, f"{scratch}/fact.parquet", []).count() == 4
    none = pub.read_filtered(spark, f"{scratch}/fact.parquet", [[("team", "!=", "X")]])
    assert sorted(r["goalkeeper"] for r in none.collect()) == ["b", "c"]


def test_column_metadata_survives_parquet(spark, scratch):
    df = spark.createDataFrame([(1, 2.0)], "a int, b double")
    labelled = with_column_metadata(df, {"a": ("Label A", "desc"), "b": (None, "only desc")})
    labelled.write.parquet(f"{scratch}/t")
    back = spark.read.parquet(f"{scratch}/t").schema
    assert back["a"].metadata == {"label": "Label A", "description": "desc"}
    assert back["b"].metadata == {"description": "only desc"}


def test_csv_sink_round_trip(spark, scratch):
    from peerscore.jobs.pages import write_log_csvs
    from peerscore.schemas import LOG_COLUMNS

    cols = {c: None for c in LOG_COLUMNS}
    rows = []
    for name, n in [("Ann-A_2025-2026.csv", 3), ("Pat-O'Neil_2024-2025.csv", 2), ("Jörn-50%_2024-2025.csv", 1)]:
        for i in range(n):
            r = dict(cols, date=f"2025-08-0{i + 1}", comp="Premier League", minutes="90", gk_saves=str(i))
            rows.append((name, i + 1, *[r[c] for c in LOG_COLUMNS]))
    schema = "file_name string, row_index int, " + ", ".join(f"{c} string" for c in LOG_COLUMNS)
    df = spark.createDataFrame(rows, schema)
    counts = {r["file_name"]: r["row_count"] for r in write_log_csvs(df, f"{scratch}/out").collect()}
    assert counts == {"Ann-A_2025-2026.csv": 3, "Pat-O'Neil_2024-2025.csv": 2, "Jörn-50%_2024-2025.csv": 1}
    lines = []
    assert {f for f in os.listdir(f"{scratch}/out") if not f.startswith(".")} == set(counts)
    for name in counts:
        with open(f"{scratch}/out/{name}", encoding="utf-8") as fh:
            for i, line in enumerate(fh.read().splitlines()):
                lines.append((f"data/raw/matchlogs/load_1/{name}", i + 1, line))
    table = spark.createDataFrame(lines, "file_path string, line_no int, line string")
    raw = ll.load_raw(table)
    got = sorted((r["source_table"], r["line_no"] - 1, *[r[c] for c in LOG_COLUMNS]) for r in raw.collect())
    want = sorted((n[:-4].lower().replace("-", "_"), i, *v) for n, i, *v in rows)
    assert got == want


def test_retired_tables_leave_the_latest_copy(spark, scratch):
    one, two = spark.range(3), spark.range(5)
    os.makedirs(f"{scratch}/latest/theirs.parquet")  # not written by this application
    first = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    pub.publish_snapshot(spark, {"one": one, "two": two}, scratch, first)
    pub.publish_snapshot(spark, {"two": two}, scratch, first + datetime.timedelta(days=1))
    assert {f for f in os.listdir(f"{scratch}/latest") if not f.startswith(("_", "."))} == {"two.parquet", "theirs.parquet"}
    assert spark.read.parquet(f"{scratch}/history/20260101T000000Z/one.parquet").count() == 3
    assert spark.read.parquet(f"{scratch}/latest/two.parquet").count() == 5


def test_a_small_table_is_published_as_one_file(spark, scratch):
    when = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    pub.publish_snapshot(spark, {"t": spark.range(2000)}, scratch, when)
    for copy in ("latest", "history/20260101T000000Z"):
        assert len(glob.glob(f"{scratch}/{copy}/t.parquet/*.parquet")) == 1
        assert spark.read.parquet(f"{scratch}/{copy}/t.parquet").count() == 2000


def test_a_key_is_in_the_range_of_one_file(spark, scratch):
    keepers = spark.range(2000).select(F.concat(F.lit("keeper_"), F.col("id")).alias("goalkeeper"), "id")
    assert pub.write_counted(pub.clustered(keepers, "goalkeeper", 8), f"{scratch}/t", lookup="goalkeeper") == 2000
    footers = [pq.ParquetFile(f).metadata.row_group(0).column(0).statistics for f in glob.glob(f"{scratch}/t/*.parquet")]
    assert len(footers) == 8 and sum(s.min <= "keeper_77" <= s.max for s in footers) == 1
    found = pub.read_filtered(spark, f"{scratch}/t", [("goalkeeper", "==", "keeper_77")])
    assert [r.id for r in found.collect()] == [77]
    assert "EqualTo(goalkeeper,keeper_77)" in found._jdf.queryExecution().toString()


def test_load_store_replaces_sources_whole(spark, scratch):
    from peerscore.schemas import LOG_COLUMNS
    from peerscore.sources import raw_store

    header = ",".join([f"g{i}" for i in range(9)] + LOG_COLUMNS)

    def lines(folder, name, dates):
        path = f"data/raw/matchlogs/{folder}/{name}"
        out = [(path, 1, header)]
        out += [(path, i + 2, d + "," * 45) for i, d in enumerate(dates)]
        return out

    rows = (
        lines("l1", "Ann-A_2025-2026.csv", ["2025-08-01", "2025-08-02"])
        + lines("l1", "Bo-B_2025-2026.csv", ["2025-08-01"])
        + lines("l2", "Ann-A_2025-2026.csv", ["2025-08-01", "2025-08-02", "2025-08-09"])
        + [("data/raw/matchlogs/l2/notes.txt", 1, "not a log")]
    )
    table = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    store = f"{scratch}/store"
    for loads in ("l2", "l1"), ("l1",), ("l1", "l2"):  # an older load arrives late, and loads come again
        raw_store.store_loads(table.where(F.split("file_path", "/")[3].isin(*loads)), store)
        raw = ll.load_raw(spark.read.parquet(store))
        assert sorted(map(tuple, raw.select("source_table", "date").collect())) == [
            ("ann_a_2025_2026", "2025-08-01"), ("ann_a_2025_2026", "2025-08-02"), ("ann_a_2025_2026", "2025-08-09"),
            ("bo_b_2025_2026", "2025-08-01"),
        ]
    report = {r["source_table"]: (r["files_replaced"], r["row_count"]) for r in ll.replace_sources(spark.read.parquet(store)).collect()}
    assert report == {"ann_a_2025_2026": (1, 3), "bo_b_2025_2026": (0, 1)}


def test_lines_meet_their_layouts_as_text_and_unsorted(spark):
    folder = "data/raw/matchlogs/20250901"
    # Made up for the test: every file has its columns in another order.
    orders = [LOG_COLUMNS[i:] + LOG_COLUMNS[:i] for i in range(len(LOG_COLUMNS))]
    rows = []
    for i, names in enumerate(orders):
        rows.append((f"{folder}/Keeper-{i}_2025-2026.csv", 1, ",".join([f"header_{n}" for n in range(9)] + names)))
        rows.append((f"{folder}/Keeper-{i}_2025-2026.csv", 2, ",".join("NA" if c == "round" else c for c in names)))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        raw = ll.load_raw(spark.createDataFrame(rows, "file_path string, line_no int, line string"))
        plan = raw._jdf.queryExecution().executedPlan().toString()
        got = {tuple(r) for r in raw.select(*LOG_COLUMNS).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {tuple(None if c == "round" else c for c in LOG_COLUMNS)}
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
