"""Office directory: listing pages to cleaned offices, incremental geocoding and enrichment.

Stages, each a DataFrame function:

1. ``office_page_frontier``: page counts from the pagers and the page URLs still to fetch.
2. ``field_offices`` / ``sub_offices``: cards to cleaned rows (the only Python step).
3. ``office_directory``: both kinds in one twelve-column table, per crawl.
4. ``current_office_directory``: each office as listed by the latest crawl listing it.
5. ``refresh_geocode_cache``: look up only addresses the previous cache lacks.
6. ``geocoded_office_directory``: coordinates, area polygon and point; the next cache.
7. ``publish_office_directory``: geometry snapshot plus attribute-only copies.

``refresh_office_directory`` runs them in order into one run folder and can
resume: a stage whose table is complete is read back instead of recomputed.
``replay_directory_refreshes`` geocodes a history of crawls, each run with the
snapshot of the run before as its cache.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintmart.functions import ids
from stintmart.functions import text as tx
from stintmart.operators.relational import drop_geometry
from stintmart.policy import DEFAULT_POLICY, Policy
from stintmart.sources import tables
from stintmart.sources.html_cards import extract_cards, extract_page_text

CARD = ".grid__content"
BODY = ".views-field.views-field-body .field-content"
ADDRESS_FIELDS = {
    "line1": ".address-line1",
    "line2": ".address-line2",
    "city": ".locality",
    "state": ".administrative-area",
    "postal": ".postal-code",
}
FIELD_SELECTORS = {
    "body": BODY,
    "office_name": ".views-field.views-field-title",
    "office_type": ".field-content",
    **ADDRESS_FIELDS,
}
SUB_SELECTORS = {
    "body": BODY,
    "office_name": ".views-field.views-field-field-field-office-location",
    "field_office_name": ".views-field.views-field-field-field-office-name",
    **ADDRESS_FIELDS,
}
PAGER = ".usa-pagination"

DIRECTORY_COLUMNS = [
    "office_name", "office_name_short", "agency", "field_office_name", "sub_office",
    "address", "city", "state", "zip", "zip_4", "address_full", "area",
]
OFFICE_KEY = ["office_name", "city", "state"]


def _ok(pages: DataFrame, listing: str | None = None) -> DataFrame:
    ok = pages.where(F.col("http_status") == 200)
    return ok if listing is None else ok.where(F.col("listing") == listing)


def _address_columns(cards: DataFrame) -> list:
    return [
        tx.street_address(F.col("line1"), F.col("line2")).alias("address"),
        F.col("city"),
        F.col("state"),
        F.col("postal").alias("zip_4"),
        tx.zip5(F.col("postal")).alias("zip"),
    ]


def field_offices(pages: DataFrame) -> DataFrame:
    """Field-office cards of successful pages, distinct per crawl, then ``St Paul`` spelled ``St. Paul``."""
    cards = extract_cards(_ok(pages, "field"), CARD, FIELD_SELECTORS, keep=["crawl_id"])
    rows = cards.select(
        "crawl_id",
        tx.labelled_section(F.col("body"), "Area of Responsibility:", "Email:").alias("area"),
        "office_name",
        F.col("office_type").alias("office_name_short"),
        tx.after_last_hyphen(F.col("office_type")).alias("agency"),
        *_address_columns(cards),
    ).distinct()
    return rows.withColumn("office_name", tx.replace_first(F.col("office_name"), "St Paul", "St. Paul"))


def sub_offices(pages: DataFrame) -> DataFrame:
    """Sub-office (check-in) cards of successful pages, one row per card, not de-duplicated."""
    cards = extract_cards(_ok(pages, "sub"), CARD, SUB_SELECTORS, keep=["crawl_id"])
    return cards.select(
        "crawl_id",
        tx.labelled_section(F.col("body"), "Area Coverage:", "Appointment Times:").alias("area"),
        "office_name",
        F.lit("ERO").alias("agency"),
        "field_office_name",
        *_address_columns(cards),
    )


def office_directory(field: DataFrame, sub: DataFrame) -> DataFrame:
    """Field and sub offices of every crawl in one table with a one-line ``address_full``."""
    both = (
        field.withColumn("sub_office", F.lit(False))
        .unionByName(sub.withColumn("sub_office", F.lit(True)), allowMissingColumns=True)
    )
    return both.select(
        "crawl_id",
        "office_name",
        F.col("office_name_short").cast("string"),
        "agency",
        F.col("field_office_name").cast("string"),
        "sub_office",
        "address",
        "city",
        "state",
        "zip",
        "zip_4",
        tx.full_address(F.col("address"), F.col("city"), F.col("state"), F.col("zip_4")).alias("address_full"),
        "area",
    )


def crawl_times(pages: DataFrame) -> DataFrame:
    """A crawl's time is the earliest fetch of any of its pages."""
    return pages.groupBy("crawl_id").agg(F.min("fetched_at").alias("crawl_time"))


def current_office_directory(directory: DataFrame, crawls: DataFrame) -> DataFrame:
    """Each office (name, city, state; NULL a value) as listed by the latest crawl that lists it.

    Listings that did not change between crawls become one row first, so an
    office's window holds its different listings, however many crawls there are.
    """
    listings = directory.join(crawls, "crawl_id").groupBy(*DIRECTORY_COLUMNS).agg(
        F.max(F.struct("crawl_time", "crawl_id")).alias("_listed"))
    latest = F.max("_listed").over(Window.partitionBy(*OFFICE_KEY))
    return listings.withColumn("_latest", latest).where(F.col("_listed") == F.col("_latest")).select(*DIRECTORY_COLUMNS)


def new_addresses(directory: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct directory addresses absent from the cache, NULL-safe (a cached failure counts as present)."""
    wanted = directory.select("address_full").distinct()
    known = cache.select(F.col("address_full").alias("_known")).distinct()
    return wanted.join(known, wanted["address_full"].eqNullSafe(known["_known"]), "left_anti")


def geocode_lookup(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Coordinates of each address from the gazetteer (exact text); misses stay NULL."""
    gaz = gazetteer.select(
        F.col("address_full").alias("_g_address"),
        F.col("latitude").cast("double").alias("office_latitude"),
        F.col("longitude").cast("double").alias("office_longitude"),
    )
    return addresses.join(gaz, addresses["address_full"] == gaz["_g_address"], "left").select(
        "address_full", "office_latitude", "office_longitude"
    )


def filter_complete_coords(df: DataFrame) -> DataFrame:
    """Rows with both coordinates present and not NaN."""
    lat, lon = F.col("office_latitude"), F.col("office_longitude")
    return df.where(lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon))


def union_fresh_cached(fresh: DataFrame, cache: DataFrame) -> DataFrame:
    """Fresh lookups (priority 0) ahead of cached coordinates (priority 1); either may be empty."""
    cols = ["address_full", F.col("office_latitude").cast("double"), F.col("office_longitude").cast("double")]
    return fresh.select(*cols, F.lit(0).alias("priority")).unionByName(
        cache.select(*cols, F.lit(1).alias("priority")))


def geocode_candidates(directory: DataFrame, cache: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Fresh lookups of uncached addresses and cached coordinates, complete ones only, with priority.

    Only addresses new to the cache reach the gazetteer; a failed lookup in
    the cache is not retried.
    """
    fresh = geocode_lookup(new_addresses(directory, cache), gazetteer)
    return filter_complete_coords(union_fresh_cached(fresh, cache))


def refresh_geocode_cache(directory: DataFrame, cache: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The next cache: fresh and cached complete coordinates, distinct."""
    return (
        geocode_candidates(directory, cache, gazetteer)
        .select("address_full", "office_latitude", "office_longitude")
        .distinct()
    )


def area_name(policy: Policy = DEFAULT_POLICY):
    """Area-of-responsibility name of a field office; NULL for sub offices.

    Two offices are listed under names that differ from their area's name; the
    rest drop their first `` Field Office``.
    """
    field = ~F.col("sub_office")
    name = F.col("office_name")
    return (
        F.when(field & (name == "Miramar Sub Office"), F.lit("Miami"))
        .when(field & (name == "St. Paul Field Office"), F.lit("St Paul"))
        .when(field & (F.col("agency") == "ERO"), tx.replace_first(name, " Field Office", ""))
    )


def join_geocodes(offices: DataFrame, candidates: DataFrame) -> DataFrame:
    """One coordinate pair per address (fresh first, then smallest latitude, longitude), joined NULL-safe."""
    pick = F.min(F.struct("priority", "office_latitude", "office_longitude")).alias("c")
    coords = candidates.groupBy(F.col("address_full").alias("_c_address")).agg(pick).select(
        "_c_address",
        F.col("c.office_latitude").alias("office_latitude"),
        F.col("c.office_longitude").alias("office_longitude"),
    )
    joined = offices.join(coords, offices["address_full"].eqNullSafe(coords["_c_address"]), "left")
    return joined.drop("_c_address")


def join_area_polygons(offices: DataFrame, areas: DataFrame, name: str = "_area") -> DataFrame:
    """Attach each office's area polygon as ``geometry_aor``, by area name; the key is not kept."""
    aor = areas.select(
        F.col("area_of_responsibility_name").alias("_area_name"),
        F.col("geometry").alias("geometry_aor"),
    )
    return offices.join(aor, offices[name] == aor["_area_name"], "left").drop("_area_name", name)


def make_point(lon: str = "office_longitude", lat: str = "office_latitude", srid: int = 4326):
    """Point (lon, lat, srid) when both coordinates are present, else NULL."""
    return F.when(
        F.col(lat).isNotNull() & F.col(lon).isNotNull(),
        F.struct(F.col(lon).alias("lon"), F.col(lat).alias("lat"), F.lit(srid).alias("srid")),
    )


def geocoded_office_directory(current: DataFrame, candidates: DataFrame, areas: DataFrame) -> DataFrame:
    """Current offices with one coordinate pair per address, the area polygon and a point."""
    located = join_geocodes(current, candidates).withColumn("_area", area_name())
    joined = join_area_polygons(located, areas)
    return joined.select(
        *DIRECTORY_COLUMNS, "office_latitude", "office_longitude", "geometry_aor",
        make_point().alias("geometry_office"),
    )


def scan_geo_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A previous geocoded snapshot as a cache (address and coordinates); no snapshot gives an empty cache."""
    schema = "address_full string, office_latitude double, office_longitude double"
    return spark.read.schema(schema).parquet(path) if tables.is_complete(spark, path) else spark.createDataFrame([], schema)


SNAPSHOT = "crawl_id string, address_full string, looked_up boolean, office_latitude double, office_longitude double"


def one_pair_per_address(cache: DataFrame) -> DataFrame:
    """The smallest complete pair of coordinates of each cached address; none after a failed lookup."""
    lat, lon = F.col("office_latitude").cast("double"), F.col("office_longitude").cast("double")
    pair = F.min(F.when(_complete(lat, lon), F.struct(lat.alias("lat"), lon.alias("lon")))).alias("pair")
    return cache.groupBy("address_full").agg(pair).select(
        "address_full", F.col("pair.lat").alias("office_latitude"), F.col("pair.lon").alias("office_longitude"))


def _complete(lat, lon):
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def with_places(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """What the gazetteer says of each of ``addresses(crawl_id, address_full)``, each taken once."""
    places = gazetteer.groupBy(F.col("address_full").alias("_listed")).agg(
        F.min(F.struct(F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"))).alias("_found"))
    return addresses.distinct().join(places, F.col("address_full") == F.col("_listed"), "left").select(
        "crawl_id", "address_full", F.col("_found.lat").alias("found_latitude"), F.col("_found.lon").alias("found_longitude"))


def next_snapshot(addresses: DataFrame, cache: DataFrame) -> DataFrame:
    """Coordinates of each address of a crawl (see ``with_places``), and whether the gazetteer had to be asked.

    An address in the cache, which holds each once, keeps the cache's
    coordinates, or none after a failed lookup, which is not repeated.
    """
    known = cache.select(F.col("address_full").alias("_known"), F.col("office_latitude").alias("_lat"),
                         F.col("office_longitude").alias("_lon"), F.lit(True).alias("_is_known"))
    joined = addresses.join(known, F.col("address_full").eqNullSafe(F.col("_known")), "left")
    asked, complete = F.col("_is_known").isNull(), _complete(F.col("_lat"), F.col("_lon"))
    kept = lambda found, cached: F.when(asked, F.col(found)).when(complete, F.col(cached))
    return joined.select("crawl_id", "address_full", asked.alias("looked_up"), kept("found_latitude", "_lat").alias("office_latitude"),
                         kept("found_longitude", "_lon").alias("office_longitude"))


def replay_directory_refreshes(directory: DataFrame, crawls: DataFrame, cache: DataFrame, gazetteer: DataFrame,
                               out_dir: str) -> DataFrame:
    """Geocode crawl after crawl, each run with the snapshot of the run before as its cache.

    ``cache`` serves the first run. Every run writes a snapshot of its own under
    ``out_dir``; those that are finished are not made again. As a snapshot holds
    the addresses of its crawl only, one that was unlisted for a run is looked
    up anew when it returns. The gazetteer is matched with the addresses of all
    crawls at once, and these are stored by crawl, so a run reads just its own
    addresses and the last snapshot.
    """
    spark = directory.sparkSession
    # The letter keeps Spark from reading crawl ids made of digits as numbers.
    listed = spark.read.parquet(tables.finished_attempt(
        spark, f"{out_dir}/addresses", lambda: with_places(directory.select("crawl_id", "address_full"), gazetteer).withColumn(
            "part", F.concat(F.lit("c"), "crawl_id")).repartition("part"), partition_by=["part"]))
    order = listed.select("crawl_id").distinct().join(crawls, "crawl_id").orderBy("crawl_time", "crawl_id").collect()
    cache, paths = one_pair_per_address(cache), []
    for k, row in enumerate(order):
        mine = listed.where(F.col("part") == f"c{row.crawl_id}")
        paths.append(tables.finished_attempt(spark, f"{out_dir}/snapshots/{k:06d}", lambda: next_snapshot(mine, cache)))
        cache = scan_geo_snapshot(spark, paths[-1])
    return spark.read.schema(SNAPSHOT).parquet(*paths) if paths else spark.createDataFrame([], SNAPSHOT)


def office_id(policy: Policy = DEFAULT_POLICY):
    """Name-based office id of name, city and state (NULL parts written ``nan``)."""
    return ids.uuid5_composite(policy.office_namespace, F.col("office_name"), F.col("city"), F.col("state"))


def dim_ice_offices(geocoded: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The geocoded directory without geometry, ``office_id`` first; repeats kept."""
    attrs = drop_geometry(geocoded)
    return attrs.select(office_id(policy).alias("office_id"), *attrs.columns)


def office_page_frontier(pages: DataFrame) -> DataFrame:
    """Per crawl and listing with a successful page: page count, every page URL, and whether it was fetched."""
    ok = _ok(pages)
    pager = extract_page_text(ok, {"pager_text": PAGER}, keep=["crawl_id", "listing", "page_no", "url"],
                              between="\n")
    listings = pager.groupBy("crawl_id", "listing").agg(
        F.max(tx.page_count(F.col("pager_text"))).alias("page_count"),
        F.min(F.substring_index(F.col("url"), "?", 1)).alias("base_url"),
    )
    frontier = listings.where("page_count > 0").select(
        "crawl_id",
        "listing",
        F.explode(F.sequence(F.lit(0), F.col("page_count") - 1)).alias("page_no"),
        "page_count",
        "base_url",
    )
    fetched = ok.select("crawl_id", "listing", "page_no", F.lit(True).alias("fetched")).distinct()
    return frontier.join(fetched, ["crawl_id", "listing", "page_no"], "left").select(
        "crawl_id",
        "listing",
        F.col("page_no").cast("int"),
        F.col("page_count").cast("int"),
        F.concat(F.col("base_url"), F.lit("?page="), F.col("page_no").cast("string")).alias("url"),
        F.coalesce(F.col("fetched"), F.lit(False)).alias("fetched"),
    )


def office_directory_history(directory: DataFrame, crawls: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """When each office was first and last listed at each address, across all crawls."""
    listed = directory.join(crawls, "crawl_id").withColumn("office_id", office_id(policy))
    spans = listed.groupBy("office_id", "address_full").agg(
        F.min("crawl_time").alias("first_seen"),
        F.max("crawl_time").alias("last_seen"),
        F.count_distinct("crawl_id").alias("crawls"),
    )
    latest = F.max("last_seen").over(Window.partitionBy("office_id"))
    return spans.withColumn("is_current", F.col("last_seen") == latest).select(
        "office_id", "address_full", "first_seen", "last_seen", "crawls", "is_current"
    )


def geocode_cache_coverage(current: DataFrame, cache: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Distinct current addresses split into cached, looked_up (gazetteer knows it) and missing."""
    addrs = current.select("address_full").distinct()
    known = cache.select(F.col("address_full").alias("_k")).distinct().withColumn("_cached", F.lit(True))
    gaz = gazetteer.select(F.col("address_full").alias("_g")).distinct().withColumn("_gaz", F.lit(True))
    flagged = (
        addrs.join(known, addrs["address_full"].eqNullSafe(known["_k"]), "left")
        .join(gaz, addrs["address_full"] == gaz["_g"], "left")
    )
    counts = flagged.agg(
        F.count_if(F.col("_cached").isNotNull()).alias("cached"),
        F.count_if(F.col("_cached").isNull() & F.col("_gaz").isNotNull()).alias("looked_up"),
        F.count_if(F.col("_cached").isNull() & F.col("_gaz").isNull()).alias("missing"),
    )
    return counts.select(
        F.expr("stack(3, 'cached', cached, 'looked_up', looked_up, 'missing', missing) AS (status, addresses)")
    )


def publish_office_directory(geocoded: DataFrame, out_dir: str) -> DataFrame:
    """Write the geometry snapshot (the next cache) and attribute-only Parquet, CSV and JSON lines.

    Returns the attribute-only rows as written to Parquet.
    """
    spark = geocoded.sparkSession
    snapshot = f"{out_dir}/geocoded_snapshot"
    if not tables.is_complete(spark, snapshot):
        geocoded.write.mode("overwrite").parquet(snapshot)
    attrs = drop_geometry(spark.read.parquet(snapshot))
    parquet_path = f"{out_dir}/offices_parquet"
    if not tables.is_complete(spark, parquet_path):
        attrs.write.mode("overwrite").parquet(parquet_path)
    published = spark.read.parquet(parquet_path)
    if not tables.is_complete(spark, f"{out_dir}/offices_csv"):
        published.write.mode("overwrite").option("header", True).option("escape", '"').option(
            "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{out_dir}/offices_csv")
    if not tables.is_complete(spark, f"{out_dir}/offices_json"):
        published.write.mode("overwrite").option("ignoreNullFields", False).json(f"{out_dir}/offices_json")
    return published


def refresh_office_directory(pages: DataFrame, cache: DataFrame, gazetteer: DataFrame, areas: DataFrame,
                             out_dir: str) -> DataFrame:
    """Frontier, cards, directory, incremental geocoding, enrichment and publication in one resumable run.

    Each stage is written under ``out_dir``; rerunning with the same folder
    skips finished stages. The geocoded snapshot written by publication is the
    cache for the next run, so that run looks up only addresses new to it.
    """
    spark = pages.sparkSession
    tables.resumed(spark, f"{out_dir}/frontier", lambda: office_page_frontier(pages))
    field = tables.resumed(spark, f"{out_dir}/field_offices", lambda: field_offices(pages))
    sub = tables.resumed(spark, f"{out_dir}/sub_offices", lambda: sub_offices(pages))
    directory = tables.resumed(spark, f"{out_dir}/office_directory", lambda: office_directory(field, sub))
    crawls = crawl_times(pages)
    current = tables.resumed(spark, f"{out_dir}/current_office_directory",
                     lambda: current_office_directory(directory, crawls))
    candidates = tables.resumed(spark, f"{out_dir}/geocode_candidates",
                        lambda: geocode_candidates(current, cache, gazetteer))
    tables.resumed(spark, f"{out_dir}/geocode_cache",
           lambda: candidates.select("address_full", "office_latitude", "office_longitude").distinct())
    geocoded = tables.resumed(spark, f"{out_dir}/geocoded_office_directory",
                      lambda: geocoded_office_directory(current, candidates, areas))
    publish_office_directory(geocoded, f"{out_dir}/published")
    return geocoded


# ---- runners over a folder of input tables -------------------------------------------------------


INPUTS = ("office_pages", "geocode_cache", "gazetteer", "aor_areas")


def _inputs(spark: SparkSession, data_dir: str):
    return tuple(tables.read_table(spark, data_dir, name) for name in INPUTS)


def current_directory_from(pages: DataFrame) -> DataFrame:
    directory = office_directory(field_offices(pages), sub_offices(pages))
    return current_office_directory(directory, crawl_times(pages))


def geocoded_directory_from(pages: DataFrame, cache: DataFrame, gazetteer: DataFrame, areas: DataFrame) -> DataFrame:
    """Pages to the geocoded current directory.

    The current directory feeds both the lookup of new addresses and the final
    join, so it is checkpointed once (to the session's checkpoint folder)
    rather than parsing every page twice.
    """
    tables.work_root(pages.sparkSession)
    current = current_directory_from(pages).checkpoint(eager=True)
    return geocoded_office_directory(current, geocode_candidates(current, cache, gazetteer), areas)


def run_office_page_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    return office_page_frontier(tables.read_table(spark, data_dir, "office_pages"))


def run_field_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    return field_offices(tables.read_table(spark, data_dir, "office_pages"))


def run_sub_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    return sub_offices(tables.read_table(spark, data_dir, "office_pages"))


def run_office_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = tables.read_table(spark, data_dir, "office_pages")
    return office_directory(field_offices(pages), sub_offices(pages))


def run_current_office_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_directory_from(tables.read_table(spark, data_dir, "office_pages"))


def run_refresh_geocode_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    pages, cache, gazetteer, _ = _inputs(spark, data_dir)
    out = tables.new_run_dir(spark, "geocode_cache")
    return tables.sink_overwrite(refresh_geocode_cache(current_directory_from(pages), cache, gazetteer), out)


def run_geocoded_office_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoded_directory_from(*_inputs(spark, data_dir))


def run_dim_ice_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    out = tables.new_run_dir(spark, "dim_ice_offices")
    return tables.sink_overwrite(dim_ice_offices(geocoded_directory_from(*_inputs(spark, data_dir))), out)


def run_publish_office_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    geocoded = geocoded_directory_from(*_inputs(spark, data_dir))
    return publish_office_directory(geocoded, tables.new_run_dir(spark, "published_offices"))


def run_refresh_office_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run's folder is named for the state of the input files, so a call after a stop goes on where the last one ended."""
    state = tables.state_of(spark, [tables.table_path(data_dir, n) for n in INPUTS])
    return refresh_office_directory(*_inputs(spark, data_dir), f"{tables.work_root(spark)}/office_refresh-{state}")


def run_replay_directory_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    pages, cache, gazetteer, _ = _inputs(spark, data_dir)
    directory = office_directory(field_offices(pages), sub_offices(pages))
    return replay_directory_refreshes(directory, crawl_times(pages), cache, gazetteer, tables.new_run_dir(spark, "refreshes"))


def run_office_directory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = tables.read_table(spark, data_dir, "office_pages")
    directory = office_directory(field_offices(pages), sub_offices(pages))
    return office_directory_history(directory, crawl_times(pages))


def run_geocode_cache_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    pages, cache, gazetteer, _ = _inputs(spark, data_dir)
    return geocode_cache_coverage(current_directory_from(pages), cache, gazetteer)
