"""Custody stays, facility paths, transfers between facilities and the transfer network.

A stay's path is its unique stint rows ordered by book-in, then stint id,
then code (NULLs first); rows still tied are ordered by person (NULLs first)
so that "the person of the next row" is well defined. Consecutive rows of a path with both codes known are
a transfer. Ordered work (the next row of a path, a person's next booking)
range-partitions on (key, order) instead of using a window per key, so one
stay or person with a very long history does not land in one task. The
network algorithms iterate over the facility graph, whose size follows the
number of facilities, and cut lineage with ``checkpoint()`` into the
session's checkpoint folder.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintmart.functions import intervals as iv
from stintmart.operators import metrics as m
from stintmart.operators import running
from stintmart.policy import DEFAULT_POLICY, MICROS_PER_DAY, Policy
from stintmart.sources import tables

STAY = "stay_ID"
UNIQUE = "WITH u AS (SELECT DISTINCT * FROM detention_stints WHERE likely_duplicate = false)"
# Marks a time line row that is an arrest in the backward scan; below minus any booking time.
NO_BOOKING = -(2**62)
PATH_ORDER_SQL = "book_in_date_time, stint_id, detention_facility_code NULLS FIRST, unique_identifier NULLS FIRST"


def path_order() -> list[Column]:
    return [F.col(m.BOOK_IN).asc(), F.col(m.STINT).asc(), F.col(m.CODE).asc_nulls_first(),
            F.col(m.PERSON).asc_nulls_first()]


def _path_key() -> Column:
    """Struct that sorts rows in path order (code NULLs first)."""
    return F.struct(F.col(m.BOOK_IN), F.col(m.STINT), F.col(m.CODE).isNotNull(), F.col(m.CODE),
                    F.col(m.PERSON).isNotNull(), F.col(m.PERSON))


# ---- stay_summaries ------------------------------------------------------------------------------

STAY_SUMMARIES_SQL = f"""{UNIQUE},
o AS (SELECT *, row_number() OVER (PARTITION BY stay_ID ORDER BY {PATH_ORDER_SQL}) AS k,
             row_number() OVER (PARTITION BY stay_ID ORDER BY book_in_date_time DESC, stint_id DESC,
                                detention_facility_code DESC NULLS LAST, unique_identifier DESC NULLS LAST) AS kr
      FROM u)
SELECT stay_ID, min(unique_identifier) AS unique_identifier, count(DISTINCT stint_id) AS stints,
       count(DISTINCT detention_facility_code) AS facilities, min(book_in_date_time) AS first_book_in,
       CASE WHEN bool_or(book_out_date_time IS NULL) THEN NULL ELSE max(book_out_date_time) END AS last_book_out,
       bool_or(book_out_date_time IS NULL) AS is_open,
       max(detention_facility_code) FILTER (WHERE k = 1) AS first_facility_code,
       max(detention_facility_code) FILTER (WHERE kr = 1) AS last_facility_code,
       coalesce(bool_or(detention_facility_code ILIKE '%HOLD'), false) AS used_hold_room
FROM o GROUP BY 1"""


def stay_summaries(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per stay: person, stints, facilities, span, open flag, first and last facility, hold-room use.

    Every figure is a distinct count, an extreme or a flag, so exact copies
    need no removal.
    """
    u = m.filter_not_duplicate(stints)
    is_open = F.max(F.col(m.BOOK_OUT).isNull())
    return u.groupBy(STAY).agg(
        F.min(m.PERSON).alias("unique_identifier"),
        F.count_distinct(m.STINT).alias("stints"),
        F.count_distinct(m.CODE).alias("facilities"),
        F.min(m.BOOK_IN).alias("first_book_in"),
        F.when(~is_open, F.max(m.BOOK_OUT)).alias("last_book_out"),
        is_open.alias("is_open"),
        F.min(_path_key())[m.CODE].alias("first_facility_code"),
        F.max(_path_key())[m.CODE].alias("last_facility_code"),
        F.coalesce(F.max(m.holdroom_predicate(F.col(m.CODE), policy)), F.lit(False)).alias("used_hold_room"),
    )


# ---- custody_survival_curve ----------------------------------------------------------------------


CUSTODY_SURVIVAL_CURVE_SQL = f"""
WITH t AS (SELECT max(greatest(book_in_date_time, book_out_date_time)) AS last_event FROM detention_stints WHERE likely_duplicate = false),
s AS ({STAY_SUMMARIES_SQL}),
d AS (SELECT CASE WHEN first_book_in < TIMESTAMP '2025-01-01' THEN 'before_2025' ELSE 'since_2025' END AS period, is_open,
             epoch_us(CASE WHEN is_open THEN last_event ELSE last_book_out END) - epoch_us(first_book_in) AS micros FROM s, t),
l AS (SELECT period, is_open, micros // 86400000000 AS day FROM d WHERE micros >= 0),
r AS (SELECT period, day, count(*) AS released FROM l WHERE NOT is_open GROUP BY ALL),
a AS (SELECT r.period, r.day, any_value(released) AS released, count(*) AS at_risk FROM r JOIN l ON l.period = r.period AND l.day >= r.day GROUP BY ALL)
SELECT a.period, a.day, any_value(a.at_risk) AS at_risk, any_value(a.released) AS released, product(1 - b.released / b.at_risk) AS still_held
FROM a JOIN a b ON b.period = a.period AND b.day <= a.day GROUP BY ALL"""


def custody_survival_curve(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Share of stays still going on after each number of days, for stays begun before and since the policy's year.

    A product-limit estimate: an open stay counts as at risk until the last
    event on record and never as released. Once stays are counted per period
    and length, the running figures order one row per day, however many stays
    there are.
    """
    u = m.filter_not_duplicate(stints)
    last = u.agg(F.max(F.greatest(m.BOOK_IN, m.BOOK_OUT)).alias("last_event"))  # one row
    stays = stay_summaries(stints, policy).join(F.broadcast(last))
    lasted = iv.duration_micros(F.col("first_book_in"), F.when(F.col("is_open"), F.col("last_event")).otherwise(F.col("last_book_out")))
    period = F.when(iv.before(F.col("first_book_in"), policy.usage_split), "before_2025").otherwise("since_2025")
    counted = stays.select(period.alias("period"), lasted.alias("micros"), "is_open").where("micros >= 0").groupBy(
        "period", F.expr(f"micros div {MICROS_PER_DAY}").alias("day")).agg(
        F.count("*").alias("stays"), F.count_if(~F.col("is_open")).alias("released"))
    from_end = Window.partitionBy("period").orderBy(F.desc("day"))
    from_start = Window.partitionBy("period").orderBy("day")
    return counted.withColumn("at_risk", F.sum("stays").over(from_end)).where("released > 0").select(
        "period", "day", "at_risk", "released",
        F.product(1 - F.col("released") / F.col("at_risk")).over(from_start).alias("still_held"))


# ---- reconcile_published_stays -------------------------------------------------------------------

RECONCILE_PUBLISHED_STAYS_SQL = f"""
WITH p AS (SELECT stay_ID, min(stay_book_in_date_time) AS i, max(stay_book_out_date_time) AS o FROM detention_stays GROUP BY 1),
s AS ({STAY_SUMMARIES_SQL})
SELECT coalesce(p.stay_ID, s.stay_ID) AS stay_ID,
       CASE WHEN s.stay_ID IS NULL THEN 'only_published' WHEN p.stay_ID IS NULL THEN 'only_in_stints'
            WHEN i IS DISTINCT FROM first_book_in AND o IS DISTINCT FROM last_book_out THEN 'both_differ'
            WHEN i IS DISTINCT FROM first_book_in THEN 'book_in_differs'
            WHEN o IS DISTINCT FROM last_book_out THEN 'book_out_differs' ELSE 'agrees' END AS status,
       i AS published_book_in, first_book_in AS stints_book_in, o AS published_book_out, last_book_out AS stints_book_out
FROM p FULL JOIN s ON p.stay_ID = s.stay_ID"""


def reconcile_published_stays(published: DataFrame, stints: DataFrame) -> DataFrame:
    """Each stay as published and as its stints add up to, with a status that says where the two disagree."""
    theirs = published.groupBy(STAY).agg(
        F.min("stay_book_in_date_time").alias("published_book_in"), F.max("stay_book_out_date_time").alias("published_book_out"),
        F.lit(True).alias("is_published"))
    ours = stay_summaries(stints).select(
        STAY, F.col("first_book_in").alias("stints_book_in"), F.col("last_book_out").alias("stints_book_out"), F.lit(True).alias("has_stints"))
    same_in = F.col("published_book_in").eqNullSafe(F.col("stints_book_in"))
    same_out = F.col("published_book_out").eqNullSafe(F.col("stints_book_out"))
    status = (F.when(F.col("has_stints").isNull(), "only_published").when(F.col("is_published").isNull(), "only_in_stints")
              .when(~same_in & ~same_out, "both_differ").when(~same_in, "book_in_differs").when(~same_out, "book_out_differs").otherwise("agrees"))
    return theirs.join(ours, STAY, "full").select(
        STAY, status.alias("status"), "published_book_in", "stints_book_in", "published_book_out", "stints_book_out")


# ---- stay_facility_paths -------------------------------------------------------------------------

STAY_FACILITY_PATHS_SQL = f"""{UNIQUE}
SELECT stay_ID, list(detention_facility_code ORDER BY {PATH_ORDER_SQL}) AS path,
       CAST(count(*) - 1 AS INTEGER) AS hops
FROM u GROUP BY 1"""


def stay_facility_paths(stints: DataFrame) -> DataFrame:
    """The ordered list of codes each stay passed through (NULL codes and repeats kept)."""
    u = m.unique_stints(stints)
    steps = F.array_sort(F.collect_list(_path_key()))
    paths = u.groupBy(STAY).agg(steps.alias("_steps"))
    path = F.transform("_steps", lambda s: s[m.CODE])
    return paths.select(STAY, path.alias("path"), (F.size("_steps") - 1).cast("int").alias("hops"))


# ---- facility_transfer_flows ---------------------------------------------------------------------

FACILITY_TRANSFER_FLOWS_SQL = f"""{UNIQUE},
p AS (SELECT stay_ID, detention_facility_code AS from_code,
             lead(detention_facility_code) OVER (PARTITION BY stay_ID ORDER BY {PATH_ORDER_SQL}) AS to_code,
             lead(unique_identifier) OVER (PARTITION BY stay_ID ORDER BY {PATH_ORDER_SQL}) AS person FROM u)
SELECT from_code, to_code, count(*) AS transfers, count(DISTINCT stay_ID) AS stays,
       count(DISTINCT person) AS people
FROM p WHERE from_code IS NOT NULL AND to_code IS NOT NULL GROUP BY 1, 2"""


def transfers(stints: DataFrame) -> DataFrame:
    """Consecutive path rows of each stay with both codes known: (stay, from, to, person of the second row)."""
    u = m.unique_stints(stints).select(STAY, m.BOOK_IN, m.STINT, m.CODE, m.PERSON)
    led = running.group_lead(u, [STAY], [m.BOOK_IN, m.STINT, m.CODE, m.PERSON],
                             {m.CODE: "to_code", m.PERSON: "person"})
    steps = led.select(STAY, F.col(m.CODE).alias("from_code"), "to_code", "person")
    return steps.where(F.col("from_code").isNotNull() & F.col("to_code").isNotNull())


def facility_transfer_flows(stints: DataFrame) -> DataFrame:
    """Transfers between facility pairs, with the stays and people behind them."""
    return transfers(stints).groupBy("from_code", "to_code").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_distinct(STAY).alias("stays"),
        F.count_distinct("person").alias("people"),
    )


# ---- stay_custody_gaps ---------------------------------------------------------------------------

GAP_ORDER_SQL = f"{PATH_ORDER_SQL}, book_out_date_time NULLS FIRST"

STAY_CUSTODY_GAPS_SQL = f"""{UNIQUE},
p AS (SELECT stay_ID, unique_identifier, stint_id, detention_facility_code AS from_code, book_out_date_time,
             lead(stint_id) OVER w AS next_stint_id, lead(detention_facility_code) OVER w AS to_code,
             lead(book_in_date_time) OVER w AS next_book_in
      FROM u WINDOW w AS (PARTITION BY stay_ID ORDER BY {GAP_ORDER_SQL}))
SELECT stay_ID, unique_identifier, stint_id, from_code, book_out_date_time, next_stint_id, to_code, next_book_in,
       (epoch_us(next_book_in) - epoch_us(book_out_date_time)) / 3600e6 AS gap_hours,
       CASE WHEN book_out_date_time IS NULL THEN 'open'
            WHEN next_book_in > book_out_date_time THEN 'gap' ELSE 'overlap' END AS kind
FROM p WHERE next_stint_id IS NOT NULL AND (book_out_date_time IS NULL OR next_book_in <> book_out_date_time)"""


def stay_custody_gaps(stints: DataFrame) -> DataFrame:
    """Consecutive stints of a stay whose hand-over is not seamless.

    A transfer should book the person in where the last stint booked them out,
    at the same instant. Each row is a stint followed by another in its stay
    (path order, then book-out) where the next book-in comes later (``gap``:
    custody time no stint accounts for), earlier (``overlap``: the person is
    recorded in two places), or the stint has no book-out at all (``open``).
    ``gap_hours`` is the signed difference, NULL for ``open``.
    """
    u = m.unique_stints(stints).select(STAY, m.PERSON, m.STINT, m.CODE, m.BOOK_IN, m.BOOK_OUT)
    led = running.group_lead(u, [STAY], [m.BOOK_IN, m.STINT, m.CODE, m.PERSON, m.BOOK_OUT],
                             {m.STINT: "next_stint_id", m.CODE: "to_code", m.BOOK_IN: "next_book_in"})
    out, nxt = F.col(m.BOOK_OUT), F.col("next_book_in")
    pairs = led.where(F.col("next_stint_id").isNotNull() & (out.isNull() | (nxt != out)))
    return pairs.select(
        STAY, m.PERSON, m.STINT, F.col(m.CODE).alias("from_code"), m.BOOK_OUT, "next_stint_id", "to_code",
        "next_book_in",
        iv.to_hours(iv.duration_micros(out, nxt)).alias("gap_hours"),
        F.when(out.isNull(), "open").when(nxt > out, "gap").otherwise("overlap").alias("kind"),
    )


# ---- rebooked_people -----------------------------------------------------------------------------

REBOOKED_PEOPLE_SQL = f"""{UNIQUE}
SELECT unique_identifier, count(DISTINCT stay_ID) AS stays, count(DISTINCT stint_id) AS stints,
       count(DISTINCT detention_facility_code) AS facilities, min(book_in_date_time) AS first_book_in,
       max(book_in_date_time) AS last_book_in
FROM u WHERE unique_identifier IS NOT NULL GROUP BY 1 HAVING count(DISTINCT stay_ID) >= 2"""


def rebooked_people(stints: DataFrame) -> DataFrame:
    """People with two or more stays. Every figure is a distinct count or an extreme, so repeats need no removal."""
    s = m.filter_not_duplicate(stints).where(F.col(m.PERSON).isNotNull())
    people = s.groupBy(m.PERSON).agg(
        F.count_distinct(STAY).alias("stays"),
        F.count_distinct(m.STINT).alias("stints"),
        F.count_distinct(m.CODE).alias("facilities"),
        F.min(m.BOOK_IN).alias("first_book_in"),
        F.max(m.BOOK_IN).alias("last_book_in"),
    )
    return people.where(F.col("stays") >= 2)


# ---- person_arrest_to_booking --------------------------------------------------------------------

PERSON_ARREST_TO_BOOKING_SQL = f"""{UNIQUE},
b AS (SELECT unique_identifier, book_in_date_time, min(stint_id) AS stint_id,
             min(detention_facility_code) AS code FROM u WHERE unique_identifier IS NOT NULL GROUP BY 1, 2),
a AS (SELECT unique_identifier, apprehension_date, row_number() OVER () AS rid FROM arrests
      WHERE unique_identifier IS NOT NULL),
n AS (SELECT a.rid, min(b.book_in_date_time) AS next_book_in FROM a LEFT JOIN b
      ON a.unique_identifier = b.unique_identifier AND b.book_in_date_time >= a.apprehension_date GROUP BY 1)
SELECT a.unique_identifier, a.apprehension_date, n.next_book_in, b.stint_id, b.code AS detention_facility_code,
       (epoch_us(n.next_book_in) - epoch_us(a.apprehension_date)) / 86400e6 AS days_to_booking
FROM a JOIN n USING (rid) LEFT JOIN b ON b.unique_identifier = a.unique_identifier
  AND b.book_in_date_time = n.next_book_in"""


def person_arrest_to_booking(arrests: DataFrame, stints: DataFrame) -> DataFrame:
    """For every arrest of a known person, the first book-in at or after it (an as-of join) and the days between.

    Bookings and arrests of a person are merged into one time line and scanned
    backwards: the running maximum of minus the booking time over the rows at or
    after an arrest is minus the first booking time. At equal times bookings come
    first in that scan, so a booking at the very instant counts. The scan is
    range-partitioned on (person, time), so a person with a very long history is
    spread over many tasks; the booking is then fetched by an equi-join on
    (person, book-in), a unique key of the booking table.
    """
    u = m.filter_not_duplicate(stints).where(F.col(m.PERSON).isNotNull())
    bookings = u.groupBy(m.PERSON, F.col(m.BOOK_IN).alias("t")).agg(
        F.min(m.STINT).alias("stint_id"), F.min(m.CODE).alias("code")
    ).withColumn("_t_us", iv.epoch_micros(F.col("t")))
    events = arrests.where(F.col(m.PERSON).isNotNull()).select(
        m.PERSON, F.col("apprehension_date").alias("t"), F.lit(0).alias("_rk"), F.lit(NO_BOOKING).alias("_v"))
    # Repeated book-in times cannot change a running maximum, so the time line takes the rows as they are.
    times = u.select(m.PERSON, F.col(m.BOOK_IN).alias("t"), F.lit(-1).alias("_rk"),
                     (-iv.epoch_micros(F.col(m.BOOK_IN))).alias("_v")).where(F.col("_v").isNotNull())
    line = events.unionByName(times).withColumn("_rt", -iv.epoch_micros(F.col("t")))
    scanned = running.running_aggregate(line, [m.PERSON], ["_rt", "_rk"], "_v", "_best", "max")
    nearest = scanned.where(F.col("_rk") == 0).select(
        m.PERSON, F.col("t").alias("apprehension_date"),
        F.when(F.col("_best") != F.lit(NO_BOOKING), -F.col("_best")).alias("_next_us"),
    )
    found = bookings.select(F.col(m.PERSON).alias("_b_person"), F.col("_t_us").alias("_b_us"),
                            F.col("t").alias("next_book_in"), "stint_id", F.col("code").alias(m.CODE))
    joined = nearest.join(found, (F.col(m.PERSON) == F.col("_b_person")) & (F.col("_next_us") == F.col("_b_us")),
                          "left")
    return joined.select(
        m.PERSON,
        "apprehension_date",
        "next_book_in",
        "stint_id",
        m.CODE,
        (iv.duration_micros(F.col("apprehension_date"), F.col("next_book_in"))
         / F.lit(float(MICROS_PER_DAY))).alias("days_to_booking"),
    )


# ---- transfer network ----------------------------------------------------------------------------


def facility_nodes(stints: DataFrame) -> DataFrame:
    return m.filter_not_duplicate(stints).where(F.col(m.CODE).isNotNull()).select(
        F.col(m.CODE).alias("node")).distinct()


def _cut(df: DataFrame, step: int, every: int = 5) -> DataFrame:
    """Cut the lineage of an iteration every few steps with a reliable checkpoint."""
    if step % every == 0:
        tables.work_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component (undirected edges src-dst).

    Each step gives every node the smallest label among itself and its
    neighbours, then jumps every label to its own label (pointer jumping), so
    labels spread along paths in logarithmically many steps. It stops when no
    label changes; the loop reads one count per step, never the data.
    """
    both = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(
        edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))
    ).where(F.col("a") != F.col("b")).distinct()
    both = _cut(both, 0, 1)
    labels = nodes.select("node", F.col("node").alias("label"))
    for step in count(1):
        spread = both.join(labels.withColumnRenamed("node", "a"), "a").groupBy(F.col("b").alias("node")).agg(
            F.min("label").alias("nb")
        )
        updated = labels.join(spread, "node", "left").select(
            "node", F.least("label", F.coalesce("nb", "label")).alias("label")
        )
        jumped = updated.alias("u").join(updated.alias("v"), F.col("u.label") == F.col("v.node"), "left").select(
            F.col("u.node").alias("node"), F.least("u.label", F.coalesce("v.label", "u.label")).alias("label")
        )
        jumped = _cut(jumped, step, 1)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")).count()
        labels = jumped
        if changed == 0:
            break
    return labels


def transfers_between_facilities(stints: DataFrame) -> DataFrame:
    """Number of transfers ``w`` from one facility (``src``) to another (``dst``).

    Copies of a path row, and rows that differ in nothing the path is ordered
    by but the person, lie side by side at one facility. Only the last of them
    leads to another facility, so they need no removal, and only the columns
    that order a path are moved.
    """
    rows = m.filter_not_duplicate(stints).select(STAY, m.BOOK_IN, m.STINT, m.CODE)
    led = running.group_lead(rows, [STAY], [m.BOOK_IN, m.STINT, m.CODE], {m.CODE: "to_code"})
    return led.where(F.col(m.CODE) != F.col("to_code")).groupBy(
        F.col(m.CODE).alias("src"), F.col("to_code").alias("dst")).agg(F.count(F.lit(1)).cast("double").alias("w"))


def transfer_graph_components(stints: DataFrame) -> DataFrame:
    """Facilities grouped into networks connected by transfers; component named by its smallest code."""
    labels = connected_components(facility_nodes(stints), transfers_between_facilities(stints))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias(m.CODE), F.col("label").alias("component"), "component_size"
    )


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """Weighted PageRank (edges ``src, dst, w``) to its fixed point; dangling rank spreads evenly.

    Iterates until the L1 change of the rank vector falls below ``tol``;
    each step reads two scalars (the change and the dangling mass).
    """
    # Written once: the steps below read one row per facility and link, never the stints.
    nodes, edges = _cut(nodes, 0, 1), _cut(edges, 0, 1)
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    links = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))
    links = _cut(links, 0, 1)
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("_has_out"))
    has_out = _cut(has_out, 0, 1)
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))
    for step in count(1):
        flagged = ranks.join(has_out, "node", "left")
        dangling = flagged.where(F.col("_has_out").isNull()).agg(F.sum("rank")).first()[0] or 0.0
        inflow = links.join(ranks.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.select("node").join(inflow, "node", "left").select(
            "node", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank")
        )
        new = _cut(new, step, 1)
        delta = new.join(ranks.withColumnRenamed("rank", "_old"), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        ranks = new
        if delta < tol:
            break
    return ranks


def facility_transfer_rank(stints: DataFrame) -> DataFrame:
    """PageRank of facilities over the transfer network (weights = transfers between distinct codes)."""
    ranks = pagerank(facility_nodes(stints), transfers_between_facilities(stints))
    return ranks.select(F.col("node").alias(m.CODE), "rank")


# ---- runners -------------------------------------------------------------------------------------


def _stints(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "detention_stints")


def run_stay_summaries(spark, data_dir):
    return stay_summaries(_stints(spark, data_dir))


def run_stay_facility_paths(spark, data_dir):
    return stay_facility_paths(_stints(spark, data_dir))


def run_facility_transfer_flows(spark, data_dir):
    return facility_transfer_flows(_stints(spark, data_dir))


def run_rebooked_people(spark, data_dir):
    return rebooked_people(_stints(spark, data_dir))


def run_stay_custody_gaps(spark, data_dir):
    return stay_custody_gaps(_stints(spark, data_dir))


def run_person_arrest_to_booking(spark, data_dir):
    return person_arrest_to_booking(tables.read_table(spark, data_dir, "arrests"), _stints(spark, data_dir))


def run_transfer_graph_components(spark, data_dir):
    return transfer_graph_components(_stints(spark, data_dir))


def run_facility_transfer_rank(spark, data_dir):
    return facility_transfer_rank(_stints(spark, data_dir))


def run_custody_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return custody_survival_curve(tables.read_table(spark, data_dir, "detention_stints"))


def run_reconcile_published_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_published_stays(tables.read_table(spark, data_dir, "detention_stays"),
                                     tables.read_table(spark, data_dir, "detention_stints"))
