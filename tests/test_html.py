"""Page extraction on hand-written pages and on pages rendered from log rows."""

import datetime
import html as htmllib
import random
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import functions as F

from peerscore.functions.text import trim_unicode
from peerscore.jobs import pages as jobs
from peerscore.plans import pages as pg
from peerscore.schemas import LOG_COLUMNS
from peerscore.sources import html as page_html
from peerscore.sources.html import TABLE_SCHEMA, extract_links, extract_tables

# All pages below are made up for the tests.
HEAD = (
    '<thead><tr class="over_header"><th>header_match</th><th data-stat="header_x" colspan="4"></th></tr>'
    + "<tr>" + "".join(f'<th data-stat="{c}">{c.title()}</th>' for c in LOG_COLUMNS) + "</tr></thead>"
)

PAGE_OK = (
    "<html><body><!-- <table id=\"matchlogs_all\"><tbody><tr><td>old</td></tr></tbody></table> -->"
    '<table id="matchlogs_all">' + HEAD + "<tbody>"
    '<tr><th data-stat="date"><a href="/m/1">2025-08-14</a></th><td>Thu</td><td> Premier&nbsp;League\t</td>'
    "<td>1,204</td><td><span>W 2&ndash;1</span></td><td>A &amp; B</td></tr>"
    '<tr class="thead"><th>Date</th><td>x</td></tr>'
    '<tr class="spacer"><td></td></tr>'
    "<tr><td> </td><td> </td></tr>"
    '<tr><td>2025-08-20<td>Wed<td colspan="20">On matchday squad, but did not play<td>Match Report'
    "</tbody></table></body></html>"
)
PAGE_NO_TABLE = "<html><body><p>Error: page not found</p><!-- <table id='matchlogs_all'></table> --></body></html>"
PAGE_EMPTY = '<html><body><table id="matchlogs_all">' + HEAD + "<tbody></tbody></table></body></html>"
PAGE_OTHER = '<html><body><table id="stats_other"><tbody><tr><td>1</td></tr></tbody></table></body></html>'


def _pages(spark, items):
    rows = [(i + 1, url, datetime.datetime(2026, 5, 1, 12, i), h) for i, (url, h) in enumerate(items)]
    return spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp, html string")


def test_table_rows_and_status(spark):
    url = "https://data.example.com/en/players/ab12/matchlogs/2025-2026/Ann-A-Match-Logs"
    pages = _pages(spark, [(url, PAGE_OK), (url, PAGE_NO_TABLE), (url, PAGE_EMPTY), (url, PAGE_OTHER)])
    ex = extract_tables(pages)
    raw = ex.where(F.col("page_id") == 1).where(F.col("row_index").isNotNull()).orderBy("row_index").collect()
    assert raw[0]["headers"][:2] == ["header_match", "header_x"] and raw[0]["headers"][2:] == LOG_COLUMNS
    assert raw[0]["cells"] == ["2025-08-14", "Thu", " Premier League\t", "1,204", "W 2–1", "A & B"]
    assert [r["row_classes"] for r in raw] == [[], ["thead"], ["spacer"], [], []]
    clean = pg.clean_rows(ex).orderBy("page_id", "row_index").collect()
    assert [r["row_index"] for r in clean] == [1, 5]
    assert clean[0]["cells"][2:4] == ["Premier League", "1204"]
    assert clean[1]["cells"] == ["2025-08-20", "Wed", "On matchday squad but did not play", "Match Report"]
    status = {r["page_id"]: (r["status"], r["row_count"]) for r in pg.page_status(pages, ex).collect()}
    assert status == {1: ("ok", 2), 2: ("no_table", 0), 3: ("empty", 0), 4: ("no_table", 0)}
    rows = pg.page_rows(pages).orderBy("row_index").collect()
    assert [r["row_index"] for r in rows] == [1, 2]
    assert rows[0]["source_table"] == "ann_a_2025_2026"
    assert rows[1]["comp"] == "On matchday squad but did not play" and rows[1]["round"] == "Match Report"
    assert rows[1]["venue"] is None


INDEX = (
    '<html><body><nav><a href="https://data.example.com/en/players/zz99/Nav-Link">x</a></nav>'
    "<table><tbody>"
    '<tr><td data-stat="player"><a href="/en/players/ab12/Ann-A">Ann&nbsp;A</a></td>'
    '<td data-stat="team"><a href="/en/squads/1/">T</a></td></tr>'
    '<tr><td data-stat="player"><a href="https://data.example.com/en/players/cd34/Bo-B">Bo</a></td></tr>'
    '<tr><td data-stat="player"><a href="https://elsewhere.example.org/en/players/ef56/X">X</a></td></tr>'
    '<tr><td data-stat="player"><a href="/en/players/ab12/matchlogs/2025-2026/Ann-A-Match-Logs">A</a></td></tr>'
    '<tr><td data-stat="player">No&nbsp;Link</td></tr>'
    '<tr><td data-stat="player"><a href="/en/players/ab12/Ann-A-Senior?x=1&amp;y=2">A</a></td></tr>'
    '<tr><td data-stat="player"><a href="/en/players/ab12/Ann-A-Senior">A</a></td></tr>'
    "</tbody></table></body></html>"
)


def test_links_and_manifest(spark):
    pages = _pages(spark, [("https://data.example.com/en/comps/9/keepers", INDEX)])
    links = [r["href"] for r in extract_links(pages).orderBy("position").collect()]
    assert links == [
        "/en/players/ab12/Ann-A",
        "https://data.example.com/en/players/cd34/Bo-B",
        "https://elsewhere.example.org/en/players/ef56/X",
        "/en/players/ab12/matchlogs/2025-2026/Ann-A-Match-Logs",
        "/en/players/ab12/Ann-A-Senior?x=1&y=2",
        "/en/players/ab12/Ann-A-Senior",
    ]
    parsed = pg.link_paths(extract_links(pages)).orderBy("position").collect()
    assert [(r["player_id"], r["player_slug"]) for r in parsed] == [
        ("ab12", "Ann-A"), ("cd34", "Bo-B"), ("ab12", "Ann-A-Senior")
    ]
    dedup = {r["player_id"]: r for r in pg.dedup_last_wins(pg.link_paths(extract_links(pages))).collect()}
    assert dedup["ab12"]["player_slug"] == "Ann-A-Senior" and dedup["ab12"]["first_position"] == 1
    assert dedup["ab12"]["n_links"] == 2
    prev = spark.createDataFrame([("ab12", "2026-05-01T00:00:00Z")], "player_id string, last_scraped_date string")
    man = {r["player_id"]: r for r in pg.players_manifest(pages, prev).collect()}
    assert man["ab12"]["matchlogs_url"] == "https://data.example.com/en/players/ab12/matchlogs/{season}/Ann-A-Senior-Match-Logs"
    assert man["ab12"]["last_scraped_date"] == "2026-05-01T00:00:00Z" and man["cd34"]["last_scraped_date"] is None


def _render(source_rows):
    body = []
    for r in source_rows:
        cells = [htmllib.escape(r[c] or "") for c in LOG_COLUMNS]
        body.append("<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>")
    return '<html><body><table id="matchlogs_all">' + HEAD + "<tbody>" + "".join(body) + "</tbody></table></body></html>"


def test_rendered_pages_give_back_their_rows(spark, small_dir):
    from peerscore.jobs.common import raw_logs

    raw = raw_logs(spark, small_dir).where(F.col("minutes").isNotNull())
    sources = [r[0] for r in raw.select("source_table").distinct().orderBy("source_table").limit(4).collect()]
    items, expected = [], []
    for s in sources:
        rows = raw.where(F.col("source_table") == s).orderBy("line_no").collect()
        rows = [r for r in rows if any((r[c] or "").strip() for c in LOG_COLUMNS)]
        slug, season = s[:-10], s[-9:]
        url = f"https://data.example.com/en/players/id/matchlogs/{season.replace('_', '-')}/{slug}-Match-Logs"
        items.append((url, _render(rows)))
        expected += [(s, i + 1, *[r[c] for c in LOG_COLUMNS]) for i, r in enumerate(rows)]
    got = pg.page_rows(_pages(spark, items)).select("source_table", "row_index", *LOG_COLUMNS).collect()
    norm = lambda v: None if v is None else v.strip().replace(",", "") or None
    want = sorted(tuple(norm(x) if isinstance(x, str) and j > 1 else x for j, x in enumerate(e)) for e in expected)
    assert sorted(tuple(r) for r in got) == want


def test_links_in_and_after_a_nested_table(spark):
    page = """<table><tr><td data-stat="player"><a href="1">x</a><table><tr><td><a href="2">in</a></td><td>y</table><a href="3">after</a><a href>bare</a><a>none</a>
      <a href="4" href="5">twice</a><td data-stat="team"><a href="6">no</a><tr><td data-stat="player"><a href="7&amp;b">open cell</a></table>
      <a href="8">no</a><td data-stat="player"><a href="9">no cell outside a table</a></td>"""
    found = extract_links(spark.createDataFrame([(1, page), (2, None)], "page_id long, html string")).collect()
    assert [(r.page_id, r.position, r.href) for r in found] == [(1, i + 1, h) for i, h in enumerate(["1", "2", "3", "", "4", "7&b"])]


def test_rows_of_a_large_batch_are_handed_on_in_parts(monkeypatch):
    monkeypatch.setattr(page_html, "_HANDED_ON", 3 * len(PAGE_OK), raising=False)
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(31)), "html": [PAGE_OK] * 30 + [None]})
    parts = list(page_html._tables(iter([pages]), "matchlogs_all"))
    assert len(parts) == 11 and max(p.num_rows for p in parts) == 15
    found = pa.Table.from_batches(parts)
    assert found.column("page_id").to_pylist() == [i for i in range(30) for _ in range(5)] + [30]
    assert found.column("table_found").to_pylist() == [True] * 150 + [False]


def test_pages_reach_the_parser_in_small_batches(spark, monkeypatch):
    """A full batch of pages would be in memory several times for each core."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit)
    pages = spark.range(12).selectExpr("id as page_id", f"concat('{PAGE_OK}', repeat(' ', 1000000)) as html").coalesce(1)
    sizes = lambda batches, *_: (pa.RecordBatch.from_pydict({"page_id": [0], "position": pa.array([b.num_rows], pa.int32()), "href": [""]}) for b in batches)
    monkeypatch.setattr(page_html, "_links", sizes)
    try:
        spark.conf.set(limit, 64 << 20)
        found = [r.position for r in extract_links(pages).collect()]
    finally:
        spark.conf.set(limit, before)
    assert sum(found) == 12 and max(found) <= 5


def _table(page, reader=page_html._TableReader):
    table = reader("matchlogs_all")
    table.feed(page)
    table.close()
    return table.found, table.done, table.headers, table.rows


def test_common_tags_are_not_left_to_the_standard_parser(monkeypatch):
    left, read = [], HTMLParser.parse_starttag
    monkeypatch.setattr(HTMLParser, "parse_starttag", lambda self, i: (left.append(self.rawdata[i : i + 8]), read(self, i))[1])
    found, done, headers, rows = _table(PAGE_OK.replace("<tr><td>2025-08-20", "<tr><td nowrap>2025-08-20") + "<p class=x>after the table")
    assert found and done and headers[2:] == LOG_COLUMNS and len(rows) == 5
    assert left == ["<td nowr"]


def test_odd_markup_is_read_as_by_the_standard_parser():
    class Standard(page_html._TableReader):
        parse_starttag = HTMLParser.parse_starttag

    # Made up for the test: deliberately broken markup in any order.
    pieces = """<tr>|<tr class="thead a&amp;b">|<TR CLASS=x>|</tr>|<td>|<td data-stat="x">|<th data-stat="n&eacute;">|<th>|</td>|</td >|<td/>|<td a="1"b="2">|<td id=t>
        |<td title='</td>'>|<a href="x>y">|</a>|text|&nbsp;|&lt|&|1,204|<!-- <td>no -->|<!--|<script>if (a<b) "<td>"</script>|<script>|</script>|<title>a<b>c</title>|<|>|</>|"
        |<?x?>|<table>|</table>|<thead>|</thead>|<tbody>|</tbody>|<td title="|<td\n data-stat="z">|<td\xa0id="t">|<br>|<img alt src="a">""".split("|")
    draw = random.Random(5)
    for _ in range(3000):
        page = '<p id="x" class="y"><table id="matchlogs_all">' + "".join(draw.choices(pieces, k=draw.randint(1, 40)))
        assert _table(page) == _table(page, Standard), page


def test_each_cell_is_cleaned_once(spark):
    cells = [["\u3000,1,204 ,\n", "", None], [" \xa0", ",", None], [None], [], ["a b"]]
    rows = [(1, True, i + 1, [], ["x"] if i else None, c) for i, c in enumerate(cells)]
    clean = pg.clean_rows(spark.createDataFrame(rows, TABLE_SCHEMA))
    assert [tuple(r) for r in clean.orderBy("row_index").collect()] == [(1, 1, ["1204 ", "", None]), (1, 5, ["a b"])]
    assert clean._jdf.queryExecution().optimizedPlan().toString().count("transform(") == 1


def test_all_unicode_white_space_is_trimmed(spark):
    letters = [chr(i) for i in range(1, 0x10000) if not 0xD800 <= i < 0xE000]
    texts = spark.createDataFrame([(f"{c} {c}a{c}b{c}\n{c}",) for c in letters] + [("",), (" \n",), (None,)], "t string")
    other = texts.where(~trim_unicode(F.col("t")).eqNullSafe(F.regexp_replace("t", r"(?U)^\s+|\s+$", "")))
    assert other.collect() == []


def test_rows_of_current_pages_take_one_look_at_the_tables(spark):
    url = "https://data.example.com/en/players/ab12/matchlogs/2025-2026/{}-Match-Logs".format
    pages = _pages(spark, [(url("Ann"), PAGE_OK), (url("Ann"), PAGE_OK), (url("Ann"), PAGE_EMPTY), (url("Bo"), PAGE_OK), (url("Cy"), PAGE_OTHER)])
    rows, status = jobs._current_page_rows(spark, pages, pg.slug_from_url(F.col("url")))
    assert sorted((r.page_id, r.row_index) for r in rows.collect()) == [(2, 1), (2, 2), (4, 1), (4, 2)]
    assert [r.status for r in status.orderBy("page_id").collect()] == ["ok", "ok", "empty", "ok", "no_table"]
    tables = [x for x in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Relation" in x and "cells" in x]
    assert len(tables) == 1 and "headers" not in tables[0]
