import datetime
import glob
import math
import os

import duckdb

from peerscore.schemas import LOG_COLUMNS

HEADER = ",".join([f"header_{i}" for i in range(9)] + LOG_COLUMNS)


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, datetime.datetime):
        if v.tzinfo:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    for p in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{p}'")
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)


def log_line(**values):
    """A line of a made-up match log, with the values in the first fields as the logs have them."""
    return ",".join([str(values.get(c, "")) for c in LOG_COLUMNS] + [""] * 9)


def match(day, minutes=90, shots=4, saves=3, goals=1, psxg=1.5, **more):
    return log_line(**{
        "date": f"2024-09-{day:02d}", "comp": "Premier League", "team": "North", "minutes": minutes, "gk_shots_on_target_against": shots,
        "gk_saves": saves, "gk_goals_against": goals, "gk_psxg": psxg,
    } | more)


def log_path(load, slug, season="2024-2025"):
    return f"data/raw/matchlogs/{load}/{slug}_{season}.csv"


def write_logs(spark, folder, files):
    """Write a line table of files given as path -> data lines."""
    rows = [(path, n, line) for path, lines in files.items() for n, line in enumerate([HEADER, *lines], 1)]
    spark.createDataFrame(rows, "file_path string, line_no int, line string").write.parquet(os.path.join(folder, "log_lines.parquet"))
    return folder
