"""The same queries written as DuckDB SQL over the input tables.

Each constant computes one job's result from the tables registered as
views under their names (``log_lines``, ``player_manifest``, ...). They are
an independent statement of what the jobs return and are used to test them.
"""

from __future__ import annotations

from ..schemas import LOG_COLUMNS, PARSED_COLUMNS

_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _raw_value(col: str, missing: bool) -> str:
    v = f"f[list_position(names, '{col}')]"
    bad = "('', 'NA', 'N/A')" if missing else "('')"
    return f"CASE WHEN {v} IN {bad} THEN NULL ELSE {v} END AS {col}"


_FILES = r"""
files AS (
  SELECT file_path,
         string_split(file_path, '/')[-2] AS load_folder,
         replace(lower(regexp_replace(string_split(file_path, '/')[-1], '\.csv$', '')), '-', '_') AS source_table,
         string_split(line, ',')[10:] AS names
  FROM log_lines
  WHERE line_no = 1 AND regexp_matches(file_path, '^data/raw/matchlogs/[^/]+/[^/]+\.csv$')
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_table ORDER BY load_folder DESC, file_path DESC) AS rn
    FROM files) WHERE rn = 1
)"""


def _raw_cte(missing: bool = True) -> str:
    cols = ",\n    ".join(_raw_value(c, missing) for c in LOG_COLUMNS)
    return (
        _FILES
        + f""",
raw AS (
  SELECT w.source_table, l.file_path, l.line_no,
    {cols}
  FROM (SELECT file_path, line_no, string_split(line, ',') AS f FROM log_lines WHERE line_no > 1) l
  JOIN winners w USING (file_path)
)"""
    )


def _num(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_NUM}') THEN CAST({c} AS DOUBLE) END)"


def _whole(c: str) -> str:
    n = _num(c)
    return f"(CASE WHEN {n} = floor({n}) THEN CAST({n} AS BIGINT) END)"


_MINUTES = "(CASE WHEN minutes = 'Match Report' THEN 0 ELSE CAST(" + _whole("minutes") + " AS INTEGER) END)"

_PARSED_CTE = f"""
parsed AS (
  SELECT file_path, line_no, source_table,
    regexp_replace(source_table, '_[0-9]{{4}}_[0-9]{{4}}$', '') AS goalkeeper,
    regexp_extract(source_table, '_([0-9]{{4}}_[0-9]{{4}})$', 1) AS season,
    CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS match_date,
    comp AS competition, round, venue, result, team, opponent, game_started,
    {_MINUTES} AS minutes_played,
    {_whole('gk_shots_on_target_against')} AS gk_shots_on_target_against,
    {_whole('gk_goals_against')} AS gk_goals_against,
    {_whole('gk_saves')} AS gk_saves,
    coalesce({_whole('gk_clean_sheets')},
      CASE WHEN {_MINUTES} > 0 AND {_whole('gk_goals_against')} > 0 THEN 0
           WHEN {_MINUTES} > 0 AND {_whole('gk_goals_against')} = 0 THEN 1 END) AS gk_clean_sheets,
    {_num('gk_psxg')} AS gk_psxg,
    {_whole('gk_pens_att')} AS gk_pens_att,
    {_whole('gk_pens_allowed')} AS gk_pens_allowed,
    {_whole('gk_pens_saved')} AS gk_pens_saved,
    {_whole('gk_pens_missed')} AS gk_pens_missed,
    {_whole('gk_passes_launched')} AS gk_passes_launched,
    {_whole('gk_passes_completed_launched')} AS gk_passes_completed_launched,
    {_whole('gk_passes')} AS gk_passes,
    {_whole('gk_passes_throws')} AS gk_passes_throws,
    {_num('gk_passes_length_avg')} AS gk_passes_length_avg,
    {_whole('gk_goal_kicks')} AS gk_goal_kicks,
    CAST({_whole('gk_goal_kicks')} AS DOUBLE) * {_num('gk_pct_goal_kicks_launched')} / 100.0 AS gk_goal_kicks_launched,
    {_num('gk_goal_kick_length_avg')} AS gk_goal_kick_length_avg,
    {_whole('gk_crosses')} AS gk_crosses,
    {_whole('gk_crosses_stopped')} AS gk_crosses_stopped,
    {_whole('gk_def_actions_outside_pen_area')} AS gk_def_actions_outside_pen_area,
    {_num('gk_avg_distance_def_actions')} AS gk_avg_distance_def_actions
  FROM raw
)"""


_METRICS = [
    ("save_pct", 0.20),
    ("psxg_minus_ga", 0.25),
    ("crosses_stopped_pct", 0.20),
    ("pass_att_p90", 0.10),
    ("long_kick_pass_completion_pct", 0.10),
    ("def_actions_outside_pen_area_p90", 0.15),
]
_MS = [m for m, _ in _METRICS]


def with_ctes(body: str, *ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body


RAW_LOGS_SQL = with_ctes("SELECT * FROM raw", _raw_cte())
PARSED_LOGS_SQL = with_ctes("SELECT * EXCLUDE (file_path, line_no) FROM parsed", _raw_cte(), _PARSED_CTE)


_LOG_LIST = "[" + ", ".join(f"'{c}'" for c in LOG_COLUMNS) + "]"

SOURCE_LINEAGE_SQL = with_ctes("SELECT file_path, source_table FROM files", _FILES)

CSV_DATASET_SCAN_SQL = with_ctes(
    """SELECT l.file_path, l.line_no, h.header,
       CASE WHEN len(l.f) < len(h.header) THEN list_resize(l.f, len(h.header)) ELSE l.f END AS fields
FROM (SELECT file_path, line_no, string_split(line, ',') AS f FROM log_lines WHERE line_no > 1) l
JOIN (SELECT file_path, string_split(line, ',') AS header FROM log_lines WHERE line_no = 1) h USING (file_path)
JOIN files USING (file_path)""",
    _FILES,
)


def _repaired_rows(source: str, missing: bool) -> str:
    cols = ",\n    ".join(_raw_value(c, missing) for c in LOG_COLUMNS)
    return f"""SELECT {source}l.file_path, l.line_no,
    {cols}
  FROM (SELECT file_path, line_no, string_split(line, ',') AS f FROM log_lines WHERE line_no > 1) l"""


HEADER_SHIFT_REPAIR_SQL = with_ctes(
    _repaired_rows("", False) + "\n  JOIN files w USING (file_path)", _FILES
)
UNION_SOURCES_SQL = with_ctes(
    _repaired_rows("w.source_table, ", False) + "\n  JOIN winners w USING (file_path)", _FILES
)
REPLACE_SOURCES_SQL = with_ctes(
    """SELECT w.source_table, w.file_path,
  CAST((SELECT count(*) FROM files f WHERE f.source_table = w.source_table) - 1 AS BIGINT) AS files_replaced,
  CAST((SELECT count(*) FROM log_lines l WHERE l.file_path = w.file_path AND l.line_no > 1) AS BIGINT) AS row_count
FROM winners w""",
    _FILES,
)
CSV_HEADER_VALIDATION_SQL = with_ctes(
    f"""SELECT file_path, CAST(len(names) AS INTEGER) AS n_names,
  CASE WHEN names = {_LOG_LIST} THEN 'ok'
       WHEN names = list_filter({_LOG_LIST}, lambda x: list_contains(names, x)) THEN 'missing_columns'
       ELSE 'unexpected' END AS status,
  CASE WHEN names = list_filter({_LOG_LIST}, lambda x: list_contains(names, x))
       THEN list_filter({_LOG_LIST}, lambda x: NOT list_contains(names, x)) END AS missing
FROM files""",
    _FILES,
)
SENTINEL_CAST_SQL = with_ctes(
    f"""SELECT file_path, line_no, minutes, {_MINUTES} AS minutes_played,
  (minutes IS NULL OR minutes = 'Match Report' OR {_whole('minutes')} IS NOT NULL) AS valid
FROM raw""",
    _raw_cte(),
)
SPLIT_SOURCE_KEY_SQL = with_ctes(
    """SELECT DISTINCT source_table,
  regexp_replace(source_table, '_[0-9]{4}_[0-9]{4}$', '') AS goalkeeper,
  regexp_extract(source_table, '_([0-9]{4}_[0-9]{4})$', 1) AS season
FROM raw""",
    _raw_cte(),
)
IMPUTE_CLEAN_SHEETS_SQL = with_ctes(
    "SELECT file_path, line_no, gk_clean_sheets FROM parsed", _raw_cte(), _PARSED_CTE
)
PERCENT_TO_COUNT_SQL = with_ctes(
    "SELECT file_path, line_no, gk_goal_kicks_launched FROM parsed", _raw_cte(), _PARSED_CTE
)


_INSTANT = "timezone('UTC', TRY_CAST(nullif(trim(last_scraped_date), '') AS TIMESTAMPTZ))"
_ORIGIN = "https://data.example.com"

URL_TEMPLATE_SQL = f"""SELECT player_id,
  '{_ORIGIN}/en/players/' || player_id || '/' || player_slug AS profile_url,
  '{_ORIGIN}/en/players/' || player_id || '/matchlogs/{{season}}/' || player_slug || '-Match-Logs' AS log_url_template
FROM player_manifest"""
UTC_TIMESTAMPS_SQL = f"""SELECT player_id, {_INSTANT} AS last_scraped_at,
  strftime({_INSTANT}, '%Y-%m-%dT%H:%M:%S+00:00') AS last_scraped_utc
FROM player_manifest"""
STALE_FILTER_SQL = f"""SELECT player_id, player_slug, {_INSTANT} AS last_scraped_at
FROM player_manifest
WHERE {_INSTANT} IS NULL OR {_INSTANT} <= TIMESTAMP '2026-06-01 00:00:00' - INTERVAL 6 DAY"""


def _worklist(where: str, seasons: list[str]) -> str:
    vals = ", ".join(f"('{s}')" for s in seasons)
    return f"""SELECT player_id, s.season, replace(matchlogs_url, '{{season}}', s.season) AS url,
  player_slug || '_' || s.season || '.csv' AS out_name
FROM player_manifest CROSS JOIN (VALUES {vals}) s(season)
WHERE {where}"""


SCRAPE_WORKLIST_SQL = _worklist(
    f"{_INSTANT} IS NULL OR {_INSTANT} <= TIMESTAMP '2026-06-01 00:00:00' - INTERVAL 6 DAY", ["2025-2026"]
)
EXPAND_WORKLIST_SQL = _worklist("true", ["2024-2025", "2025-2026"])
RELATIVE_PATHS_SQL = """SELECT key,
  CASE WHEN starts_with(key, 'public/') THEN key[8:] ELSE key END AS rel_path,
  'cache/' || CASE WHEN starts_with(key, 'public/') THEN key[8:] ELSE key END AS local_path
FROM remote_objects"""
LISTING_DIFF_SQL = """SELECT r.key, r.key[8:] AS rel_path, 'cache/' || r.key[8:] AS local_path,
  CASE WHEN l.rel_path IS NULL OR r.last_modified > l.last_modified THEN 'download' ELSE 'skip' END AS action
FROM remote_objects r LEFT JOIN local_objects l ON l.rel_path = r.key[8:]
WHERE starts_with(r.key, 'public/') AND NOT ends_with(r.key, '/') AND length(r.key) > 7"""
SYNC_SUMMARY_SQL = (
    "SELECT CAST(count_if(action = 'download') AS BIGINT) AS downloaded, "
    "CAST(count_if(action = 'skip') AS BIGINT) AS skipped FROM ("
    + LISTING_DIFF_SQL
    + ")"
)
SNAPSHOT_AS_OF_SQL = """SELECT file_name, key, last_modified, size FROM (
  SELECT regexp_extract(key, '^public/history/[^/]+/([^/]+)$', 1) AS file_name, key, last_modified, size,
    row_number() OVER (PARTITION BY regexp_extract(key, '^public/history/[^/]+/([^/]+)$', 1)
                       ORDER BY last_modified DESC, key DESC) AS rn
  FROM remote_objects
  WHERE regexp_matches(key, '^public/history/[^/]+/[^/]+$') AND last_modified <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
) WHERE rn = 1"""


CONFORM_COLUMNS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{n}', '{t}', '{src}')" for i, (n, t, src) in enumerate(PARSED_COLUMNS)
) + ") t(position, column_name, data_type, source_column)"


_FACT_COLS = [
    "goalkeeper", "team", "matches_played", "clean_sheets", "ga", "saves",
    "shots_on_target_against", "save_pct", "psxg_minus_ga", "crosses_faced_p90",
    "crosses_stopped_pct", "pass_att_p90", "long_kick_pass_completion_pct",
    "def_actions_outside_pen_area_p90", "avg_distance_def_actions",
]
_RATING_COLS = (
    ["goalkeeper", "team"] + _MS + [f"z_{m}" for m in _MS] + [f"pct_{m}" for m in _MS]
    + ["overall_score", "overall_rank"]
)


def _layout_values(model: str, cols: list[str]) -> str:
    return ", ".join(f"('{model}', '{c}', {i + 1})" for i, c in enumerate(cols))


_DICT = (
    "layout AS (SELECT * FROM (VALUES "
    + _layout_values("fct_goalkeeper_performance", _FACT_COLS) + ", "
    + _layout_values("mart_goalkeeper_league_ratings", _RATING_COLS)
    + ") t(model, column_name, position)),\n"
    "docs AS (SELECT DISTINCT model, column_name, label, description FROM column_docs)"
)
COLUMN_DICTIONARY_EXPORT_SQL = (
    "WITH " + _DICT + """
SELECT l.model, l.column_name, CAST(l.position AS INTEGER) AS position, d.label, d.description
FROM layout l LEFT JOIN docs d USING (model, column_name)"""
)
LABEL_COLUMNS_SQL = (
    "WITH " + _DICT + """
SELECT CAST(l.position AS INTEGER) AS position, l.column_name, coalesce(d.label, l.column_name) AS display_name, d.description
FROM layout l LEFT JOIN docs d USING (model, column_name)
WHERE l.model = 'fct_goalkeeper_performance'"""
)
MANIFEST_JSON_IO_SQL = (
    "SELECT player_id, player_slug, player_url, matchlogs_url, last_scraped_date FROM player_manifest"
)
SQL_QUERY_SQL = with_ctes(
    """SELECT goalkeeper, season, count(*) AS appearances, sum(gk_saves) AS saves
FROM parsed WHERE competition = 'Premier League' AND minutes_played >= 1
GROUP BY goalkeeper, season""",
    _raw_cte(), _PARSED_CTE,
)
