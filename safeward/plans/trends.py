"""Jobs on how things develop: how long actions stay open, how delays move, when
reporting changed for good, which mild incidents came before a severe one, and which
phrases give a category away.

Each job takes a Spark session and the folder of the six raw tables.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.exprs import days_between
from ..operators import cleaning
from ..operators.joins import spread_join
from ..sources import tables
from .workspace import Workspace

#: Days over which delays are followed.
DELAY_DAYS = 90
#: Hours before a severe incident in which a mild one counts as a warning.
WARNING_HOURS = 720
#: Non-empty weeks in a period of steady volume, at least.
PERIOD_WEEKS = 8


# --- how long actions stay open ------------------------------------------------------------


def open_shares(durations: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate per ``department`` from ``days`` and whether ``finished``.

    An action that is still open counts as at risk up to the day it was last seen, and
    then no longer. Rows are counted per day first, so a department's window only
    spans the calendar.
    """
    by_day = Window.partitionBy("department").orderBy("days")
    later = by_day.rowsBetween(0, Window.unboundedFollowing)
    return (
        durations.groupBy("department", "days")
        .agg(F.count("*").alias("seen"), F.count_if("finished").alias("completed"))
        .withColumn("at_risk", F.sum("seen").over(later))
        .withColumn("open_share", F.product(1 - F.col("completed") / F.col("at_risk")).over(by_day))
        .filter("completed > 0").select("department", "days", "at_risk", "completed", "open_share")
    )


def followup_completion_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per department, the share of follow-up actions still open so many days after the report."""
    ws = Workspace(spark, root)
    reports = ws.facts.select("incident_id", "reported_ts").filter(F.col("reported_ts").isNotNull())
    finished = F.col("completed_date").isNotNull()
    actions = ws.action_facts().filter(finished | (F.col("status") == "pending")).select(
        "action_id", "incident_id", "staff_id", finished.alias("finished"),
        F.coalesce("completed_date", F.lit(ws.as_of).cast("date")).alias("until"))
    actions = spread_join(actions, reports, "incident_id").filter(F.col("reported_ts").isNotNull())
    actions = spread_join(actions, ws.staff().select("staff_id", "department"), "staff_id")
    return open_shares(actions.filter(F.col("department").isNotNull()).select(
        "department", days_between(F.col("reported_ts"), F.col("until")).alias("days"), "finished").filter("days >= 0"))


# --- delays over any period ------------------------------------------------------------------


def delay_summaries(incidents: DataFrame) -> DataFrame:
    """``(event_date, delay_days, delays)``: how often each delay occurred on each event day.

    Delays are whole days, so this is as small as a sketch and loses nothing. Summaries
    of several days are added up to give those of any period.
    """
    return (incidents.filter(F.col("delay_days").isNotNull())
            .groupBy(F.to_date("event_ts").alias("event_date"), "delay_days").agg(F.count("*").alias("delays")))


def delay_quantiles(summaries: DataFrame, period: str, **quantiles: float) -> DataFrame:
    """``delays`` and each quantile, a delay that occurred, per value of column ``period``."""
    upto = Window.partitionBy(period).orderBy("delay_days")
    counted = summaries.groupBy(period, "delay_days").agg(F.sum("delays").alias("delays")).withColumns({
        "upto": F.sum("delays").over(upto), "all": F.sum("delays").over(Window.partitionBy(period))})
    return counted.groupBy(period).agg(F.sum("delays").alias("delays"), *(
        F.min(F.when(F.col("upto") >= q * F.col("all"), F.col("delay_days"))).alias(name) for name, q in quantiles.items()))


def rolling_reporting_delay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Median and 90th percentile delay of the preceding 90 days, for each event day.

    Stores ``delay_summaries`` in folder ``out``, replacing an earlier version, or in a new
    folder beside the session's checkpoints; the quantiles are read from that table alone.
    """
    folder = out or tables.scratch_root(spark, "delay_summaries")
    tables.write_table(delay_summaries(Workspace(spark, root).incidents("linked")), folder, "delay_summaries")
    stored = tables.read_table(spark, folder, "delay_summaries")
    days = stored.select("event_date").distinct()
    reached = stored.withColumn("event_date", F.explode(F.sequence(
        F.col("event_date"), F.date_add("event_date", DELAY_DAYS - 1))))
    return delay_quantiles(reached.join(days, "event_date", "left_semi"), "event_date", p50=0.5, p90=0.9)


# --- lasting changes in volume -----------------------------------------------------------------


def steady_periods(counts: list[int], least: int = PERIOD_WEEKS) -> list[tuple[int, int]]:
    """First and last place of each period in the best division of ``counts``.

    The best division has the smallest sum of squared differences from each period's
    mean, with a penalty for every period that grows with the usual change from one
    count to the next; of equally good ones, one with the fewest periods.
    """
    many = len(counts)
    if many < 2 * least:
        return [(0, many - 1)] if many else []
    penalty = 1.5 * math.log(many) * sum((a - b) ** 2 for a, b in zip(counts, counts[1:], strict=False)) / (many - 1)
    sums, squares = [0], [0]
    for c in counts:
        sums.append(sums[-1] + c)
        squares.append(squares[-1] + c * c)

    def spread(a: int, b: int) -> float:  # whole numbers until the division, so equal counts give 0
        return ((b - a) * (squares[b] - squares[a]) - (sums[b] - sums[a]) ** 2) / (b - a)

    best: list[tuple[float, int, int] | None] = [(0.0, 0, 0)] + [None] * many
    for end in range(least, many + 1):
        best[end] = min((best[start][0] + spread(start, end) + penalty, best[start][1] + 1, start)
                        for start in range(end - least + 1) if best[start])
    periods, end = [], many
    while end:
        periods.append((best[end][2], end - 1))
        end = best[end][2]
    return periods[::-1]


def reporting_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Periods of steady weekly incident volume; a single busy week does not make one."""
    weeks = (Workspace(spark, root).incidents("parsed").filter(F.col("event_ts").isNotNull())
             .groupBy(F.to_date(F.date_trunc("week", "event_ts")).alias("week")).agg(F.count("*").alias("n")))
    rows = sorted(map(tuple, weeks.collect()))  # one row per calendar week
    return spark.createDataFrame(
        [(rows[a][0], rows[b][0], b - a + 1, n := sum(r[1] for r in rows[a:b + 1]), n / (b - a + 1))
         for a, b in steady_periods([n for _, n in rows])],
        "first_week date, last_week date, weeks long, incident_count long, mean_count double")


# --- warnings ------------------------------------------------------------------------------------


def warnings_before_severe_incidents(spark: SparkSession, root: str) -> DataFrame:
    """For each severe incident, the milder ones of its kind at its place in the 30 days before.

    Time is cut into stretches of 30 days and a mild incident is entered in its own and
    the next one, so even a busy place is counted a stretch at a time.
    """
    reach = WARNING_HOURS * 3600
    incidents = Workspace(spark, root).incidents("linked").filter(
        F.col("event_ts").isNotNull() & F.col("location_id").isNotNull() & F.col("category").isNotNull()
        & F.col("severity").isNotNull())
    severe = F.col("severity").isin("high", "critical")
    clock = F.hour("event_ts") * 3600 + F.minute("event_ts") * 60 + F.second("event_ts")
    at = F.unix_date(F.to_date("event_ts")).cast("long") * 86400 + clock  # wall-clock time, in no time zone
    stretch = F.floor(at / reach)
    placed = incidents.select(
        "incident_id", "location_id", "category", severe.alias("severe"), at.alias("at"),
        F.explode(F.when(severe, F.array(stretch)).otherwise(F.array(stretch, stretch + 1))).alias("stretch"))
    # Both counts run on from the start of the stretch, so every row is added to each only once.
    in_time = Window.partitionBy("location_id", "category", "stretch").orderBy("at")
    earlier = in_time.rangeBetween(Window.unboundedPreceding, -1)
    too_early = in_time.rangeBetween(Window.unboundedPreceding, -reach - 1)
    mild = ~F.col("severe")
    last = F.max(F.when(mild, F.struct("at", "incident_id"))).over(earlier)
    return placed.select(
        "incident_id", "severe", "at",
        (F.count_if(mild).over(earlier) - F.count_if(mild).over(too_early)).alias("warnings"), last.alias("last"),
    ).filter("severe").select(
        "incident_id", "warnings",
        F.when(F.col("last.at") >= F.col("at") - reach, F.col("last.incident_id")).alias("last_warning_id"))


# --- new keyword rules ---------------------------------------------------------------------------


def _phrases(words: str, longest: int = 3) -> Column:
    """The different runs of one to ``longest`` words in the array ``words``."""
    def runs(size: int) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1))),
                          lambda i: i + size - 1 <= F.size(words))
        return F.transform(starts, lambda i: F.array_join(F.slice(words, i, F.lit(size)), " "))

    return F.array_distinct(F.concat(*(runs(n + 1) for n in range(longest))))


def keyword_rules(incidents: DataFrame, least: int = 10, support: float = 0.001, confidence: float = 0.8,
                  known_rules=rules.KEYWORD_RULES) -> DataFrame:
    """Phrases that point to one category, from ``incident_id``, ``category`` and ``description``.

    A phrase must occur in ``least`` categorised incidents and in the share ``support`` of
    them, and one category must hold the share ``confidence``. ``new_incidents`` is the
    number of incidents with the phrase that none of ``known_rules`` reclassifies.
    """
    # The words are stored, as a text would be split again for each of its phrases.
    words = F.regexp_extract_all(F.lower("description"), F.lit(r"([\p{L}0-9]+)"), F.lit(1))
    described = tables.stored_rows(
        cleaning.classify_by_keywords(incidents.filter(F.col("description").isNotNull()), rules_=known_rules)
        .select("incident_id", "category", F.col("category_reclassified").isNull().alias("is_new"), words.alias("words"))
        .dropDuplicates(["incident_id"]), "keyword-rules")
    needed = max(least, math.ceil(described.filter(F.col("category").isNotNull()).count() * support - 1e-9))
    return (
        described.select("category", "is_new", F.explode(_phrases("words")).alias("phrase"))
        .groupBy("phrase", "category").agg(F.count("*").alias("n"), F.count_if("is_new").alias("fresh"))
        .groupBy("phrase").agg(
            F.sum(F.when(F.col("category").isNotNull(), F.col("n"))).alias("incident_count"),
            F.max(F.when(F.col("category").isNotNull(), F.struct("n", "category"))).alias("top"),
            F.sum("fresh").alias("new_incidents"))
        .withColumn("confidence", F.col("top.n") / F.col("incident_count"))
        .filter((F.col("incident_count") >= needed) & (F.col("confidence") >= confidence))
        .select("phrase", "top.category", "incident_count", "confidence", "new_incidents")
    )


def mine_keyword_rules(spark: SparkSession, root: str) -> DataFrame:
    """Phrases in descriptions that point to one category, as candidates for new rules."""
    raw = Workspace(spark, root).raw("raw_incidents").select("incident_id", "category", "description")
    return keyword_rules(cleaning.standardize_category(raw))
