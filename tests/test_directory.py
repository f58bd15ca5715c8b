"""Office directory: text rules, card extraction from generated pages, and the geocoding steps."""

from __future__ import annotations

import gc
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from stintmart.plans import directory as d
from stintmart.sources import html_cards, tables
from stintmart.sources.html_cards import extract_cards, parse_html, parse_selector, first_text


def _one(spark, expr, *values, schema="a string, b string"):
    cols = schema.count(",") + 1
    row = tuple(values) + (None,) * (cols - len(values))
    return spark.createDataFrame([row], schema).select(expr.alias("x")).first()["x"]


# A made-up listing page for the test: entities, a no-break space, a missing
# line 2, a card without postal code, and a page cut short inside the last card.
PAGE = """<html><body><div class="view-content">
<div class="grid__content">
 <div class="views-field views-field-title"><h2>Alpha &amp; Beta Field Office</h2></div>
 <div class="views-field views-field-field-office-type"><div class="field-content">Alpha - Beta - ERO</div></div>
 <p class="address"><span class="address-line1">Suite 9, 12 Main St</span><br>
 <span class="locality"> Springfield </span>, <span class="administrative-area">CO</span>
 <span class="postal-code">00979-1234</span></p>
 <div class="views-field views-field-body"><div class="field-content"><p>AREA OF RESPONSIBILITY: CO,
   WY</p><p>Email: a@example.org</p></div></div>
</div>
<div class="grid__content">
 <div class="views-field views-field-title"><h2>Gamma Field Office</h2></div>
 <div class="views-field views-field-field-office-type"><div class="field-content">Gamma Office</div></div>
 <p class="address"><span class="address-line1">Federal Building</span><span class="address-line2">Room 5</span>
 <span class="locality">Gamma</span>
 <div class="views-field views-field-body"><div class="field-content">No label here
"""


def test_card_extraction_tolerates_messy_html(spark):
    pages = spark.createDataFrame([("c1", PAGE)], "crawl_id string, html string")
    cards = extract_cards(pages, d.CARD, d.FIELD_SELECTORS, keep=["crawl_id"]).orderBy("card_no").collect()
    assert len(cards) == 2
    first, second = cards
    assert first["office_name"] == "Alpha & Beta Field Office"
    assert first["office_type"] == "Alpha - Beta - ERO"
    assert first["city"] == "Springfield"
    assert first["postal"] == "00979-1234"
    assert first["line2"] is None
    assert second["postal"] is None and second["state"] is None
    assert second["line2"] == "Room 5"


def test_selectors_descendant_and_compound():
    root = parse_html('<div class="a b"><p class="c">x</p></div><p class="c">y</p>')
    assert first_text(root, parse_selector(".a.b .c")) == "x"
    assert first_text(root, parse_selector(".b.a")) == "x"
    assert first_text(root, parse_selector(".a.z")) is None
    with pytest.raises(ValueError):
        parse_selector("div > p")


def test_field_offices_cleaning(spark):
    pages = spark.createDataFrame(
        [(1, "c1", "field", 0, "u?page=0", datetime(2025, 1, 1), 200, PAGE)],
        "page_id bigint, crawl_id string, listing string, page_no int, url string, fetched_at timestamp_ntz, "
        "http_status int, html string",
    )
    rows = {r["office_name"]: r for r in d.field_offices(pages).collect()}
    a = rows["Alpha & Beta Field Office"]
    assert a["agency"] == "ERO"
    assert a["area"] == "CO, WY"
    assert a["address"] == "9, 12 Main St"
    assert (a["zip"], a["zip_4"]) == ("00979", "00979-1234")
    g = rows["Gamma Field Office"]
    assert g["agency"] == "Gamma Office"
    assert g["area"] is None
    assert g["address"] == "5"


def test_directory_chain_and_second_run_looks_up_nothing(spark, sf01, tmp_path):
    pages, cache, gaz, areas = (tables.read_table(spark, sf01, n)
                                for n in ("office_pages", "geocode_cache", "gazetteer", "aor_areas"))
    current = d.current_directory_from(pages)
    new_cache = d.refresh_geocode_cache(current, cache, gaz)
    assert new_cache.where(F.col("office_latitude").isNull() | F.isnan("office_latitude")).count() == 0
    assert new_cache.count() == new_cache.distinct().count()
    # A second run with the new cache: every address the gazetteer knows is now cached.
    again = d.geocode_cache_coverage(current, new_cache, gaz)
    assert {r["status"]: r["addresses"] for r in again.collect()}["looked_up"] == 0
    geo = d.geocoded_office_directory(current, d.geocode_candidates(current, cache, gaz), areas)
    assert geo.count() >= current.count()
    assert geo.where(F.col("geometry_office").isNotNull() != F.col("office_latitude").isNotNull()).count() == 0


def test_refresh_office_directory_resumes(spark, sf001, tmp_path):
    pages, cache, gaz, areas = (tables.read_table(spark, sf001, n)
                                for n in ("office_pages", "geocode_cache", "gazetteer", "aor_areas"))
    out = str(tmp_path / "refresh")
    first = sorted(map(tuple, d.refresh_office_directory(pages, cache, gaz, areas, out).drop(
        "geometry_aor", "geometry_office").collect()), key=str)
    again = sorted(map(tuple, d.refresh_office_directory(pages, cache, gaz, areas, out).drop(
        "geometry_aor", "geometry_office").collect()), key=str)
    assert first == again
    published = spark.read.parquet(f"{out}/published/offices_parquet")
    csv = spark.read.option("header", True).csv(f"{out}/published/offices_csv")
    js = spark.read.json(f"{out}/published/offices_json")
    assert published.count() == csv.count() == js.count() == len(first)
    assert not [c for c in published.columns if "geometry" in c]


def test_published_copies_read_back_as_written(spark, tmp_path):
    """Outer spaces, quotes, line breaks and a column without values survive in CSV and JSON."""
    rows = [("1", "  Main St 5 ", None), ("2", 'Suite "B", floor 2', None), ("3", "two\nlines", None), ("4", None, None)]
    published = d.publish_office_directory(spark.createDataFrame(rows, "office string, address string, agency string"), str(tmp_path))
    csv = tables.scan_csv(spark, f"{tmp_path}/offices_csv", published.schema)
    js = spark.read.schema(published.schema).json(f"{tmp_path}/offices_json")
    assert sorted(map(tuple, published.collect())) == sorted(map(tuple, csv.collect())) == sorted(map(tuple, js.collect())) == rows
    assert all('"agency":null' in r["value"] for r in spark.read.text(f"{tmp_path}/offices_json").collect())


def test_area_after_emoji(spark):
    """Characters beyond 16 bits, before or inside the section, do not shift it."""
    texts = ["\U0001f600\U0001f600 Area of Responsibility: CO, WY Email: x", "Area of Responsibility: CO \U0001f600, WY email: x",
             "area of responsibility: all", "Area of Responsibility:Email:", "no label", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(d.tx.labelled_section(F.col("t"), "Area of Responsibility:", "Email:"))
    assert [r[0] for r in rows.collect()] == ["CO, WY", "CO \U0001f600, WY", "all", "", None, None]


def test_replayed_refreshes_use_the_last_snapshot(spark, tmp_path):
    listed = {"c1": ["a", "b", "gone", None], "c2": ["a", "b"], "c3": ["a", "gone", "new"]}
    directory = spark.createDataFrame([(c, x) for c, xs in listed.items() for x in xs * 2], "crawl_id string, address_full string")
    crawls = spark.createDataFrame([("c1", 3), ("c3", 5), ("c2", 4), ("empty", 1)], "crawl_id string, crawl_time int")
    nan = float("nan")
    cache = spark.createDataFrame([("a", 2.0, 1.0), ("a", 1.0, 9.0), ("a", 0.5, None), ("b", nan, 1.0), ("gone", 7.0, 7.0)],
                                  "address_full string, office_latitude double, office_longitude double")
    places = spark.createDataFrame([("a", 0.0, 0.0), ("b", 3.0, 3.0), ("gone", 8.0, 8.0)],
                                   "address_full string, latitude double, longitude double")

    def replay(gazetteer):
        found = d.replay_directory_refreshes(directory, crawls, cache, gazetteer, str(tmp_path)).collect()
        return {(r.crawl_id, r.address_full): tuple(r)[2:] for r in found}

    known, failed = (False, 1.0, 9.0), (False, None, None)
    expected = {
        ("c1", "a"): known, ("c1", "b"): failed, ("c1", "gone"): (False, 7.0, 7.0), ("c1", None): (True, None, None),
        ("c2", "a"): known, ("c2", "b"): failed,
        # Unlisted for a run, so no longer in the cache: looked up again.
        ("c3", "a"): known, ("c3", "gone"): (True, 8.0, 8.0), ("c3", "new"): (True, None, None),
    }
    assert replay(places) == expected
    # A second call finds every run finished and asks no gazetteer.
    assert replay(places.limit(0)) == expected


def test_refresh_goes_on_where_a_stopped_run_ended(spark, sf001, tmp_path, monkeypatch):
    """The registered job finds its earlier folder by the state of the input files."""
    for name in d.INPUTS:
        (tmp_path / f"{name}.parquet").write_bytes(open(f"{sf001}/{name}.parquet", "rb").read())

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(d, "geocoded_office_directory", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            d.run_refresh_office_directory(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        for finished in ("office_page_frontier", "field_offices", "sub_offices", "geocode_candidates"):
            patch.setattr(d, finished, stop)
        rows = d.run_refresh_office_directory(spark, str(tmp_path)).count()
    assert rows == d.run_geocoded_office_directory(spark, str(tmp_path)).count()


def test_current_directory_keeps_each_office_as_last_listed(spark):
    """An office that moved, one that left the listing, one without a state, and a repeated row."""
    rows = [("c1", "A", "X", "old"), ("c2", "A", "X", "new"), ("c2", "A", "X", "new"), ("c3", "A", "X", "new"), ("c3", "A", "X", "second"),
            ("c1", "B", "X", "left"), ("c1", "C", None, "old"), ("c2", "C", None, None), ("c1", "D", "X", "back"), ("c2", "D", "X", "away"),
            ("c3", "D", "X", "back")]
    listed = spark.createDataFrame(rows, "crawl_id string, office_name string, state string, address string")
    others = [c for c in d.DIRECTORY_COLUMNS if c not in listed.columns]
    crawls = spark.sql("SELECT * FROM VALUES ('c1', 1), ('c2', 2), ('c3', 2) AS t(crawl_id, crawl_time)")
    current = d.current_office_directory(listed.select("*", *[F.lit("x").alias(c) for c in others]), crawls)
    assert current.columns == list(d.DIRECTORY_COLUMNS)
    assert sorted((r.office_name, r.address or "") for r in current.collect()) == [
        ("A", "new"), ("A", "second"), ("B", "left"), ("C", ""), ("D", "back")]


def test_replay_of_numbered_crawls_is_read_in_one_scan(spark, tmp_path):
    """Crawl ids made of digits stay texts, and the result does not get a plan of its own per crawl."""
    directory = spark.createDataFrame([("007", "a"), ("7", "a"), ("7", "b")], "crawl_id string, address_full string")
    crawls = spark.createDataFrame([("007", 1), ("7", 2)], "crawl_id string, crawl_time int")
    cache = spark.createDataFrame([], "address_full string, office_latitude double, office_longitude double")
    places = spark.createDataFrame([("a", 1.0, 2.0)], "address_full string, latitude double, longitude double")
    found = d.replay_directory_refreshes(directory, crawls, cache, places, str(tmp_path))
    assert "Union" not in found._jdf.queryExecution().toString()
    assert sorted(map(tuple, found.collect())) == [("007", "a", True, 1.0, 2.0), ("7", "a", False, 1.0, 2.0), ("7", "b", True, None, None)]


def test_parsed_pages_do_not_pile_up():
    """Without Python's search for rings of references, only the page in use stays in memory."""
    page = "<div class='a'>" + "<p>text</p>" * 50 + "</div>"
    batch = pa.RecordBatch.from_pydict({"id": list(range(200)), "html": [page] * 200})
    gc.collect()
    gc.disable()
    try:
        most = 0
        for row, root in html_cards.read_trees(batch, "html"):
            if row["id"] % 50 == 49:
                most = max(most, sum(type(o) is html_cards.Node for o in gc.get_objects()))
    finally:
        gc.enable()
    assert 50 < most < 500
