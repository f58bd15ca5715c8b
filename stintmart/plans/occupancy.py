"""Head counts reconstructed from stint intervals, and per-person custody time.

All figures are distinct counts, extremes or unions of intervals, which exact
copies of a row cannot change, so these jobs dedupe only the narrow
projections they use instead of shuffling whole rows. Rows of one stint that
overlap are merged into islands per (code, stint). The daily series is a
running sum of +1/-1 day deltas per code over a grid bounded by the calendar;
the instant-level peak uses ``operators.running``, which stays balanced when a
single facility holds a large share of all stints.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintmart.functions import intervals as iv
from stintmart.operators import metrics as m
from stintmart.operators.running import running_aggregate
from stintmart.policy import DEFAULT_POLICY, MICROS_PER_DAY, Policy
from stintmart.sources import tables


def merge_islands(df: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Union overlapping ``[start, end]`` ranges per key into islands (``start``, ``end``).

    Rows are per key small sets (one stint's rows), so a window per key is
    bounded; ``end`` must be non-NULL (use a far-future sentinel for open ends).
    Callers pass distinct rows: the distinct collapses published copies
    map-side, so a stint repeated many times does not fill one window task.
    """
    w = Window.partitionBy(*keys).orderBy(start, end)
    prev_max = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = df.withColumn("_new", F.when(prev_max.isNull() | (F.col(start) > prev_max), 1).otherwise(0))
    island = flagged.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return island.groupBy(*keys, "_island").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_island")


# ---- daily_occupancy_from_stints -----------------------------------------------------------------

DAILY_OCCUPANCY_FROM_STINTS_SQL = """
WITH u AS (SELECT DISTINCT * FROM detention_stints WHERE likely_duplicate = false),
s AS (SELECT * FROM u WHERE detention_facility_code IS NOT NULL),
d AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2023-10-01', DATE '2026-01-01', INTERVAL 1 DAY)),
occ AS (SELECT detention_facility_code, d.date, count(DISTINCT stint_id) AS n FROM s JOIN d
        ON s.book_in_date_time <= CAST(d.date AS TIMESTAMP)
       AND (s.book_out_date_time IS NULL OR s.book_out_date_time > CAST(d.date AS TIMESTAMP)) GROUP BY 1, 2),
bi AS (SELECT detention_facility_code, CAST(book_in_date_time AS DATE) AS date, count(DISTINCT stint_id) AS n
       FROM s GROUP BY 1, 2),
bo AS (SELECT detention_facility_code, CAST(book_out_date_time AS DATE) AS date, count(DISTINCT stint_id) AS n
       FROM s WHERE book_out_date_time IS NOT NULL GROUP BY 1, 2),
k AS (SELECT detention_facility_code, date FROM occ UNION SELECT detention_facility_code, date FROM bi
      UNION SELECT detention_facility_code, date FROM bo)
SELECT k.detention_facility_code, k.date, coalesce(occ.n, 0) AS in_custody_at_midnight,
       coalesce(bi.n, 0) AS booked_in, coalesce(bo.n, 0) AS booked_out
FROM k LEFT JOIN occ USING (detention_facility_code, date) LEFT JOIN bi USING (detention_facility_code, date)
LEFT JOIN bo USING (detention_facility_code, date)
WHERE k.date BETWEEN DATE '2023-10-01' AND DATE '2025-12-31'"""


def _day(d: str) -> int:
    return (date.fromisoformat(d) - date(1970, 1, 1)).days


def daily_occupancy(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per code and day of the series: stints in custody at midnight, booked in, booked out."""
    first, last = _day(policy.series_start), _day(policy.series_end)
    u = m.filter_not_duplicate(stints).where(F.col(m.CODE).isNotNull())
    bin_, bout = F.col(m.BOOK_IN), F.col(m.BOOK_OUT)
    in_day = F.unix_date(F.to_date(bin_))
    out_day = F.unix_date(F.to_date(bout))
    # First midnight at or after book-in; last midnight strictly before book-out (open: end of series).
    d0 = F.when(F.date_trunc("day", bin_) == bin_, in_day).otherwise(in_day + 1)
    d1 = F.when(bout.isNull(), F.lit(last)).when(F.date_trunc("day", bout) == bout, out_day - 1).otherwise(out_day)
    ranges = u.select(
        m.CODE, m.STINT, F.greatest(d0, F.lit(first)).alias("d0"), F.least(d1, F.lit(last)).alias("d1")
    ).where(F.col("d0") <= F.col("d1"))
    islands = merge_islands(ranges.distinct(), [m.CODE, m.STINT], "d0", "d1")
    deltas = islands.select(m.CODE, F.col("d0").alias("day"), F.lit(1).alias("delta")).unionByName(
        islands.select(m.CODE, (F.col("d1") + 1).alias("day"), F.lit(-1).alias("delta"))
    ).groupBy(m.CODE, "day").agg(F.sum("delta").alias("delta"))
    span = deltas.groupBy(m.CODE).agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    grid = span.select(m.CODE, F.explode(F.sequence("lo", "hi")).alias("day"))
    w = Window.partitionBy(m.CODE).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    occupancy = (
        grid.join(deltas, [m.CODE, "day"], "left")
        .withColumn("in_custody_at_midnight", F.sum(F.coalesce("delta", F.lit(0))).over(w))
        .where(F.col("in_custody_at_midnight") > 0)
        .select(m.CODE, "day", "in_custody_at_midnight")
    )
    booked_in = u.groupBy(m.CODE, in_day.alias("day")).agg(F.count_distinct(m.STINT).alias("booked_in"))
    booked_out = u.where(bout.isNotNull()).groupBy(m.CODE, out_day.alias("day")).agg(
        F.count_distinct(m.STINT).alias("booked_out")
    )
    out = occupancy.join(booked_in, [m.CODE, "day"], "full_outer").join(booked_out, [m.CODE, "day"], "full_outer")
    return out.where(F.col("day").between(first, last)).select(
        m.CODE,
        F.date_from_unix_date("day").alias("date"),
        F.coalesce("in_custody_at_midnight", F.lit(0)).cast("bigint").alias("in_custody_at_midnight"),
        F.coalesce("booked_in", F.lit(0)).cast("bigint").alias("booked_in"),
        F.coalesce("booked_out", F.lit(0)).cast("bigint").alias("booked_out"),
    )


# ---- occupancy_vs_reported -----------------------------------------------------------------------

OCCUPANCY_VS_REPORTED_SQL = f"""
WITH o AS ({DAILY_OCCUPANCY_FROM_STINTS_SQL}),
p AS (SELECT detention_facility_code, date, max(n_detained) AS reported FROM facility_population
      WHERE date BETWEEN DATE '2023-10-01' AND DATE '2025-12-31' GROUP BY 1, 2)
SELECT detention_facility_code, date, coalesce(o.in_custody_at_midnight, 0) AS reconstructed, p.reported,
       p.reported - coalesce(o.in_custody_at_midnight, 0) AS difference
FROM o FULL OUTER JOIN p USING (detention_facility_code, date)"""


def occupancy_vs_reported(stints: DataFrame, population: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Reconstructed midnight head count next to the published one, per code (exact text) and day."""
    occ = daily_occupancy(stints, policy).select(m.CODE, "date", "in_custody_at_midnight")
    rep = (
        population.where(F.col("date").between(F.lit(policy.series_start).cast("date"),
                                               F.lit(policy.series_end).cast("date")))
        .groupBy(m.CODE, "date")
        .agg(F.max("n_detained").alias("reported"))
    )
    both = occ.join(rep, [m.CODE, "date"], "full_outer")
    recon = F.coalesce("in_custody_at_midnight", F.lit(0)).cast("bigint")
    return both.select(m.CODE, "date", recon.alias("reconstructed"), "reported",
                       (F.col("reported") - recon).alias("difference"))


# ---- peak_occupancy ------------------------------------------------------------------------------

PEAK_OCCUPANCY_SQL = """
WITH u AS (SELECT DISTINCT * FROM detention_stints WHERE likely_duplicate = false),
s AS (SELECT * FROM u WHERE detention_facility_code IS NOT NULL),
iv AS (SELECT detention_facility_code, stint_id, book_in_date_time AS a,
              coalesce(book_out_date_time, TIMESTAMP '9999-12-31 00:00:00') AS b FROM s
       WHERE book_out_date_time IS NULL OR book_out_date_time > book_in_date_time),
t AS (SELECT DISTINCT detention_facility_code, a AS t FROM iv),
c AS (SELECT t.detention_facility_code, t.t, count(DISTINCT iv.stint_id) AS n FROM t JOIN iv
      ON t.detention_facility_code = iv.detention_facility_code AND iv.a <= t.t AND t.t < iv.b GROUP BY 1, 2),
p AS (SELECT detention_facility_code, max(n) AS peak FROM c GROUP BY 1),
pa AS (SELECT c.detention_facility_code, p.peak, min(c.t) AS peak_at FROM c JOIN p
       ON c.detention_facility_code = p.detention_facility_code AND c.n = p.peak GROUP BY 1, 2),
codes AS (SELECT DISTINCT detention_facility_code FROM s)
SELECT codes.detention_facility_code, coalesce(pa.peak, 0) AS peak, pa.peak_at
FROM codes LEFT JOIN pa USING (detention_facility_code)"""

FAR_FUTURE = "9999-12-31 00:00:00"


def peak_occupancy(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per code: the most stints held at one instant (half-open intervals) and when it was first reached."""
    u = m.filter_not_duplicate(stints).where(F.col(m.CODE).isNotNull())
    codes = u.select(m.CODE).distinct()
    far = iv.epoch_micros(iv.ts_literal(FAR_FUTURE))
    spans = u.where(F.col(m.BOOK_OUT).isNull() | (F.col(m.BOOK_OUT) > F.col(m.BOOK_IN))).select(
        m.CODE, m.STINT,
        iv.epoch_micros(F.col(m.BOOK_IN)).alias("a"),
        F.coalesce(iv.epoch_micros(F.col(m.BOOK_OUT)), far).alias("b"),
    )
    # Overlapping rows of one stint count once; touching ones ([a, b) then [b, c)) never overlap.
    islands = merge_islands(spans.distinct(), [m.CODE, m.STINT], "a", "b")
    events = islands.select(m.CODE, F.col("a").alias("t"), F.lit(1).cast("bigint").alias("delta")).unionByName(
        islands.where(F.col("b") < far).select(m.CODE, F.col("b").alias("t"), F.lit(-1).cast("bigint").alias("delta"))
    ).groupBy(m.CODE, "t").agg(F.sum("delta").alias("delta"))
    counts = running_aggregate(events, [m.CODE], ["t"], "delta", "n", "sum")
    peaks = counts.groupBy(m.CODE).agg(F.max("n").alias("peak"))
    first = counts.join(peaks, m.CODE).where(F.col("n") == F.col("peak")).groupBy(m.CODE, "peak").agg(
        F.min("t").alias("t")
    )
    return codes.join(first, m.CODE, "left").select(
        m.CODE,
        F.coalesce("peak", F.lit(0)).cast("bigint").alias("peak"),
        (iv.epoch() + F.make_dt_interval(secs=F.col("t") / F.lit(1_000_000))).alias("peak_at"),
    )


# ---- person_custody_days -------------------------------------------------------------------------

PERSON_CUSTODY_DAYS_SQL = """
WITH u AS (SELECT DISTINCT * FROM detention_stints WHERE likely_duplicate = false),
s AS (SELECT * FROM u WHERE unique_identifier IS NOT NULL),
iv AS (SELECT unique_identifier, epoch_us(book_in_date_time) AS a, epoch_us(book_out_date_time) AS b FROM s
       WHERE book_out_date_time > book_in_date_time),
o AS (SELECT *, max(b) OVER (PARTITION BY unique_identifier ORDER BY a, b
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM iv),
len AS (SELECT unique_identifier, sum(greatest(0, b - greatest(a, coalesce(pm, a)))) AS micros FROM o GROUP BY 1),
base AS (SELECT unique_identifier, count(DISTINCT stint_id) AS stints,
                count(DISTINCT stint_id) FILTER (WHERE book_out_date_time IS NULL) AS open_stints,
                min(book_in_date_time) AS first_book_in, max(book_out_date_time) AS last_book_out FROM s GROUP BY 1)
SELECT base.*, coalesce(len.micros, 0) / 86400e6 AS custody_days FROM base LEFT JOIN len USING (unique_identifier)"""


def person_custody_days(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per person: stints, open stints, first book-in, last book-out and days in custody without double counting.

    The union length is a sum over intervals sorted by start of the part of
    each that lies beyond every earlier interval's end, using a running maximum
    of ends (``operators.running``).
    """
    u = m.filter_not_duplicate(stints).where(F.col(m.PERSON).isNotNull())
    base = u.groupBy(m.PERSON).agg(
        F.count_distinct(m.STINT).alias("stints"),
        m.count_distinct_where(m.STINT, f"`{m.BOOK_OUT}` IS NULL").alias("open_stints"),
        F.min(m.BOOK_IN).alias("first_book_in"),
        F.max(m.BOOK_OUT).alias("last_book_out"),
    )
    spans = u.where(F.col(m.BOOK_OUT) > F.col(m.BOOK_IN)).select(
        m.PERSON, iv.epoch_micros(F.col(m.BOOK_IN)).alias("a"), iv.epoch_micros(F.col(m.BOOK_OUT)).alias("b")
    )
    prior = running_aggregate(spans, [m.PERSON], ["a", "b"], "b", "pm", "max", exclusive=True)
    beyond = F.greatest(F.lit(0), F.col("b") - F.greatest(F.col("a"), F.coalesce(F.col("pm"), F.col("a"))))
    lengths = prior.groupBy(m.PERSON).agg(F.sum(beyond).alias("_micros"))
    return base.join(lengths, m.PERSON, "left").select(
        m.PERSON, "stints", "open_stints", "first_book_in", "last_book_out",
        (F.coalesce("_micros", F.lit(0)) / F.lit(float(MICROS_PER_DAY))).alias("custody_days"),
    )


# ---- overlapping_person_stints -------------------------------------------------------------------

OVERLAPPING_PERSON_STINTS_SQL = """
WITH u AS (SELECT DISTINCT * FROM detention_stints WHERE likely_duplicate = false),
s AS (SELECT unique_identifier, stint_id, epoch_us(book_in_date_time) AS a, epoch_us(book_out_date_time) AS b
      FROM u WHERE unique_identifier IS NOT NULL AND book_out_date_time > book_in_date_time)
SELECT x.unique_identifier, x.stint_id AS stint_a, y.stint_id AS stint_b,
       max((least(x.b, y.b) - greatest(x.a, y.a)) // 1000000) AS overlap_seconds
FROM s x JOIN s y ON x.unique_identifier = y.unique_identifier AND x.stint_id < y.stint_id
  AND x.a < y.b AND y.a < x.b
GROUP BY 1, 2, 3"""


def overlapping_person_stints(stints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Pairs of one person's stints that overlap for a positive time, with the largest overlap in seconds.

    A sweep over each person's time line, with no candidate pairs. Spans are
    ranked by start; span x overlaps exactly the spans ranked after it whose
    start lies before x's end, so its partners are the ranks ``r + 1 .. n``,
    where ``n`` counts the person's starts before x's end. One running count
    over starts and ends (``operators.running``, balanced for a person with
    very many stints) gives both ``r`` and ``n``; partners are then fetched by
    an equi-join on (person, rank), a unique key, so the work follows the
    number of overlapping pairs, not the square of a person's stints.
    """
    u = m.filter_not_duplicate(stints).where(F.col(m.PERSON).isNotNull() & (F.col(m.BOOK_OUT) > F.col(m.BOOK_IN)))
    spans = u.select(
        m.PERSON, m.STINT, iv.epoch_micros(F.col(m.BOOK_IN)).alias("a"), iv.epoch_micros(F.col(m.BOOK_OUT)).alias("b")
    ).distinct()
    # At equal times an end sorts before a start, so a span starting at another's end does not overlap it.
    starts = spans.select(m.PERSON, m.STINT, "a", "b", F.col("a").alias("t"), F.lit(1).alias("kind"),
                          F.lit(1).cast("bigint").alias("one"))
    ends = spans.select(m.PERSON, m.STINT, "a", "b", F.col("b").alias("t"), F.lit(0).alias("kind"),
                        F.lit(0).cast("bigint").alias("one"))
    line = running_aggregate(starts.unionByName(ends), [m.PERSON], ["t", "kind", m.STINT, "b"], "one", "n", "sum")
    per_span = line.groupBy(m.PERSON, m.STINT, "a", "b").agg(
        F.max(F.when(F.col("kind") == 1, F.col("n"))).alias("r"),
        F.max(F.when(F.col("kind") == 0, F.col("n"))).alias("n"),
    )
    ranked = line.where(F.col("kind") == 1).select(
        F.col(m.PERSON).alias("_y_person"), F.col("n").alias("_y_rank"), F.col(m.STINT).alias("_y_stint"),
        F.col("a").alias("_y_a"), F.col("b").alias("_y_b"))
    wanted = per_span.where(F.col("n") > F.col("r")).withColumn(
        "_y_rank", F.explode(F.sequence(F.col("r") + 1, F.col("n"))))
    pairs = wanted.join(ranked, (F.col(m.PERSON) == F.col("_y_person")) & (wanted["_y_rank"] == ranked["_y_rank"]))
    pairs = pairs.where(F.col(m.STINT) != F.col("_y_stint"))
    overlap = F.least("b", "_y_b") - F.greatest("a", "_y_a")
    return pairs.groupBy(
        m.PERSON,
        F.least(m.STINT, "_y_stint").alias("stint_a"),
        F.greatest(m.STINT, "_y_stint").alias("stint_b"),
    ).agg(F.max(F.floor(overlap / F.lit(1_000_000))).cast("bigint").alias("overlap_seconds"))


# ---- runners -------------------------------------------------------------------------------------


def _stints(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "detention_stints")


def run_daily_occupancy_from_stints(spark, data_dir):
    return daily_occupancy(_stints(spark, data_dir))


def run_occupancy_vs_reported(spark, data_dir):
    return occupancy_vs_reported(_stints(spark, data_dir), tables.read_table(spark, data_dir, "facility_population"))


def run_peak_occupancy(spark, data_dir):
    return peak_occupancy(_stints(spark, data_dir))


def run_person_custody_days(spark, data_dir):
    return person_custody_days(_stints(spark, data_dir))


def run_overlapping_person_stints(spark, data_dir):
    return overlapping_person_stints(_stints(spark, data_dir))
