"""League standings from stored HTTP replies of a standings service.

A reply is usable when its status is 200 and its body is a JSON object with a ``standings``
array; each array element is one team. The league and the date come from the URL
(``.../v1/{league}/standings/{yyyy-MM-dd}``). "Latest reply per URL" and "latest date per
league" are aggregates (``max_by``/``max``) joined back by key, so a URL fetched very often
never forms one oversized window partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.json_fields import doc, elements, is_array_at, is_object, long_at, rounded_long_at, text_at
from sluice.functions.timefns import add_months_end_aware
from sluice.session import materialise, new_run_dir
from sluice.sources.stored import overwrite_table
from sluice.sources.tables import read_table

TEAM_COLUMNS = ["conference", "division", "team", "team_abbv", "gp", "w", "l", "ot", "pts", "pts_pct", "rank"]
CONFERENCES = ["Eastern", "Western"]
DIVISIONS = ["Metropolitan", "Atlantic", "Central", "Pacific"]


def classify_replies(replies: DataFrame) -> DataFrame:
    """Add ``league``, ``date``, the parsed body ``_doc`` and ``reason`` (null when usable)."""
    with_doc = replies.withColumn("_doc", doc("body"))
    v = F.col("_doc")
    teams = elements(v, "$.standings")
    reason = (F.when(F.col("status") != 200, F.lit("http_status"))
              .when(~is_object(v), F.lit("not_json"))
              .when(~is_array_at(v, "$.standings"), F.lit("no_standings"))
              .when(F.size(teams) == 0, F.lit("empty")))
    # A one-row generator keeps filters on these columns above it, so the body is parsed once.
    flags = F.struct(v.alias("_parsed"), reason.alias("reason"))
    return with_doc.select(
        *replies.columns, F.inline(F.array(flags)),
        F.nullif(F.regexp_extract("url", r"/v1/([^/]+)", 1), F.lit("")).alias("league"),
        F.try_to_date(F.regexp_extract("url", r"([^/]+)/*$", 1), "yyyy-MM-dd").alias("date"),
    ).withColumnRenamed("_parsed", "_doc")


def usable_replies(classified: DataFrame) -> DataFrame:
    """Usable replies, those with an empty array included, with their typed teams in ``teams``."""
    def team(e: F.Column) -> F.Column:
        return F.struct(
            text_at(e, "$.conferenceName").alias("conference"), text_at(e, "$.divisionName").alias("division"),
            text_at(e, "$.teamName.default").alias("team"), text_at(e, "$.teamAbbrev.default").alias("team_abbv"),
            long_at(e, "$.gamesPlayed").alias("gp"), long_at(e, "$.wins").alias("w"), long_at(e, "$.losses").alias("l"),
            long_at(e, "$.otLosses").alias("ot"), long_at(e, "$.points").alias("pts"),
            rounded_long_at(e, "$.pointPctg").alias("pts_pct"), long_at(e, "$.leagueSequence").alias("rank"))

    return classified.filter(F.coalesce("reason", F.lit("empty")) == "empty").select(
        "reply_id", "url", "fetched_at", "league", "date",
        F.transform(elements(F.col("_doc"), "$.standings"), team).alias("teams"))


def team_rows(usable: DataFrame) -> DataFrame:
    """One typed row per team of every usable reply."""
    return usable.select(*[c for c in usable.columns if c != "teams"], F.inline("teams"))


def latest_usable_per_url(usable: DataFrame) -> DataFrame:
    """The usable reply with the latest ``fetched_at`` (then larger ``reply_id``) of each URL."""
    chosen = usable.groupBy("url").agg(F.max_by("reply_id", F.struct("fetched_at", "reply_id")).alias("reply_id"))
    return usable.join(chosen, ["url", "reply_id"], "left_semi")


def _replies(spark: SparkSession, base: str) -> DataFrame:
    return classify_replies(read_table(spark, base, "standings_replies", spread_rows=True))


def _stored_replies(spark: SparkSession, base: str) -> DataFrame:
    """Usable replies, parsed once and stored, for reports that read them more than once."""
    return materialise(usable_replies(_replies(spark, base)))


def standings_flatten(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Overwrite the stored standings with one typed row per team per usable reply, and list them.

    The rows replace those of ``table`` in one step, so its readers never see half of them. Without a
    ``table`` they go to a new one. They are listed by league, conference, points (most first) and games played.
    """
    rows = team_rows(usable_replies(_replies(spark, base))).select("reply_id", "date", "league", *TEAM_COLUMNS)
    stored = overwrite_table(rows, table or new_run_dir(spark, "standings"))
    return stored.orderBy(F.col("league").asc_nulls_last(), F.col("conference").asc_nulls_last(),
                          F.col("pts").desc_nulls_first(), F.col("gp").asc_nulls_last())


def standings_on_date(spark: SparkSession, base: str, asof: dt.date = dt.date(2026, 3, 15)) -> DataFrame:
    """Standings of every league on one date, from the last usable reply for it."""
    replies = usable_replies(_replies(spark, base).filter(F.col("date") == F.lit(asof)))
    last = replies.groupBy("league").agg(F.max_by("teams", F.struct("fetched_at", "reply_id")).alias("teams"))
    return team_rows(last).select("league", *TEAM_COLUMNS)


def standings_fetch_failures(spark: SparkSession, base: str) -> DataFrame:
    """Stored replies that yield no team rows, with the first failing check as reason."""
    failed = _replies(spark, base).filter(F.col("reason").isNotNull())
    return failed.select("reply_id", "url", "status", "fetched_at", "reason")


def _latest_and_prior(spark: SparkSession, base: str) -> DataFrame:
    """Team rows of each league's latest date ``asof`` and of one calendar month earlier."""
    counted = latest_usable_per_url(_stored_replies(spark, base))
    dates = counted.groupBy("league").agg(F.max("date").alias("asof"))
    picked = counted.join(dates, "league").filter(
        (F.col("date") == F.col("asof")) | (F.col("date") == add_months_end_aware("asof", -1)))
    return team_rows(picked).withColumnRenamed("date", "asof_date")


def standings_for_date(spark: SparkSession, base: str) -> DataFrame:
    """Standings of each league for its latest date and for one calendar month earlier."""
    return _latest_and_prior(spark, base).select("asof_date", "league", *TEAM_COLUMNS)


def _per_team(rows: DataFrame) -> DataFrame:
    """One row per (league, asof_date, team): the team's row with the smallest rank."""
    best = F.min(F.struct(F.col("rank").isNull().alias("rn"), "rank", "pts", "gp"))
    return (rows.filter(F.col("team").isNotNull()).groupBy("league", "asof", "asof_date", "team")
            .agg(best.alias("b")).select("league", "asof", "asof_date", "team", "b.rank", "b.pts", "b.gp"))


def standings_month_change(spark: SparkSession, base: str) -> DataFrame:
    """Points and games gained by each team between the prior and the latest date."""
    teams = _per_team(_latest_and_prior(spark, base))
    now = teams.filter(F.col("asof_date") == F.col("asof")).select(
        "league", "team", F.col("pts").alias("pts_now"), F.col("gp").alias("gp_now"),
        F.col("rank").alias("rank_now"), "asof")
    prior = teams.filter(F.col("asof_date") == add_months_end_aware("asof", -1)).select(
        "league", "team", F.col("pts").alias("pts_prior"), F.col("gp").alias("gp_prior"),
        F.col("rank").alias("rank_prior"))
    both = now.join(prior, ["league", "team"], "inner")
    return both.select("league", "team", "pts_now", "pts_prior",
                       (F.col("pts_now") - F.col("pts_prior")).alias("pts_gained"),
                       (F.col("gp_now") - F.col("gp_prior")).alias("gp_gained"), "rank_now", "rank_prior")


def standings_slices(spark: SparkSession, base: str) -> DataFrame:
    """League, conference and division views of the latest standings (one table, tagged)."""
    current = _latest_and_prior(spark, base).filter("asof_date = asof")
    slices = F.array(
        F.struct(F.lit("league").alias("scope"), F.lit("all").alias("slice")),
        F.when(F.col("conference").isin(CONFERENCES), F.struct(F.lit("conference").alias("scope"),
                                                               F.col("conference").alias("slice"))),
        F.when(F.col("division").isin(DIVISIONS), F.struct(F.lit("division").alias("scope"),
                                                           F.col("division").alias("slice"))))
    tagged = current.withColumn("s", F.explode(F.filter(slices, lambda x: x.isNotNull())))
    return tagged.select("league", "s.scope", "s.slice", "conference", "division", "team", "team_abbv",
                         "gp", "w", "l", "ot", "pts", "pts_pct")


def division_leaders_daily(spark: SparkSession, base: str) -> DataFrame:
    """Leader of every division on every date, with the margin over the runner-up.

    Computed with two grouped aggregates (top points, then the best value below the top and
    how many teams share the top) instead of collecting each division's rows.
    """
    rows = team_rows(latest_usable_per_url(_stored_replies(spark, base))).filter(F.col("division").isNotNull())
    key = ["league", "date", "division"]
    leader = F.min(F.struct(F.col("pts").isNull().alias("a"), (-F.col("pts")).alias("b"),
                            F.col("rank").isNull().alias("c"), F.col("rank").alias("d"),
                            F.col("team").isNull().alias("e"), F.col("team").alias("f"),
                            F.col("conference").alias("g"), F.col("pts").alias("h")))
    first = rows.groupBy(*key).agg(leader.alias("lead"), F.count(F.lit(1)).alias("teams"),
                                   F.max("pts").alias("top"), F.count("pts").alias("scored"))
    with_top = rows.join(first.select(*key, "top"), key)
    second = with_top.groupBy(*key).agg(
        F.count_if(F.col("pts") == F.col("top")).alias("at_top"),
        F.max(F.when(F.col("pts") < F.col("top"), F.col("pts"))).alias("below"))
    out = first.join(second, key)
    runner_up = F.when(F.col("at_top") >= 2, F.col("top")).otherwise(F.col("below"))
    margin = F.when(F.col("scored") >= 2, F.col("lead.h") - runner_up)
    return out.select("league", "date", "division", F.col("lead.g").alias("conference"),
                      F.col("lead.f").alias("team"), F.col("lead.h").alias("pts"), "teams", margin.alias("margin"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_REPLIES_CTE = """
r AS (
  SELECT *, nullif(regexp_extract(url, '/v1/([^/]+)', 1), '') AS league,
         TRY_CAST(regexp_extract(url, '([^/]+)/*$', 1) AS DATE) AS date,
         CASE WHEN status <> 200 THEN 'http_status'
              WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
              WHEN json_type(body) <> 'OBJECT' THEN 'not_json'
              WHEN coalesce(json_type(body, '$.standings'), '') <> 'ARRAY' THEN 'no_standings'
              WHEN json_array_length(body, '$.standings') = 0 THEN 'empty' END AS reason
  FROM standings_replies
),
t AS (
  SELECT reply_id, url, fetched_at, date, league, unnest(json_extract(body, '$.standings[*]')) AS e
  FROM r WHERE reason IS NULL
),
teams AS (
  SELECT reply_id, url, fetched_at, date, league,
    json_extract_string(e, '$.conferenceName') AS conference, json_extract_string(e, '$.divisionName') AS division,
    json_extract_string(e, '$.teamName.default') AS team, json_extract_string(e, '$.teamAbbrev.default') AS team_abbv,
    TRY_CAST(json_extract_string(e, '$.gamesPlayed') AS BIGINT) AS gp,
    TRY_CAST(json_extract_string(e, '$.wins') AS BIGINT) AS w,
    TRY_CAST(json_extract_string(e, '$.losses') AS BIGINT) AS l,
    TRY_CAST(json_extract_string(e, '$.otLosses') AS BIGINT) AS ot,
    TRY_CAST(json_extract_string(e, '$.points') AS BIGINT) AS pts,
    round(TRY_CAST(json_extract_string(e, '$.pointPctg') AS DECIMAL(38,10)), 0)::BIGINT AS pts_pct,
    TRY_CAST(json_extract_string(e, '$.leagueSequence') AS BIGINT) AS rank
  FROM t
),
chosen AS (
  SELECT arg_max(reply_id, (fetched_at, reply_id)) AS reply_id FROM r WHERE coalesce(reason, 'empty') = 'empty' GROUP BY url
),
counted AS (SELECT * FROM teams WHERE reply_id IN (SELECT reply_id FROM chosen)),
lastd AS (SELECT league, max(date) AS latest FROM r WHERE reply_id IN (SELECT reply_id FROM chosen) GROUP BY 1),
wanted AS (
  SELECT league, latest AS asof_date FROM lastd
  UNION ALL
  SELECT league, CASE WHEN latest = last_day(latest) THEN last_day(latest - INTERVAL 1 MONTH)
                      ELSE CAST(latest - INTERVAL 1 MONTH AS DATE) END FROM lastd
),
for_date AS (
  SELECT c.date AS asof_date, c.league, conference, division, team, team_abbv, gp, w, l, ot, pts, pts_pct, rank
  FROM counted c JOIN wanted w ON c.league = w.league AND c.date = w.asof_date
)
"""

STANDINGS_FLATTEN_SQL = f"""
WITH {_REPLIES_CTE}
SELECT reply_id, date, league, conference, division, team, team_abbv, gp, w, l, ot, pts, pts_pct, rank FROM teams
"""

STANDINGS_FETCH_FAILURES_SQL = f"""
WITH {_REPLIES_CTE}
SELECT reply_id, url, status, fetched_at, reason FROM r WHERE reason IS NOT NULL
"""

STANDINGS_ON_DATE_SQL = f"""
WITH {_REPLIES_CTE}
SELECT league, conference, division, team, team_abbv, gp, w, l, ot, pts, pts_pct, rank FROM teams
WHERE reply_id IN (SELECT arg_max(reply_id, (fetched_at, reply_id)) FROM r
                   WHERE coalesce(reason, 'empty') = 'empty' AND date = DATE '2026-03-15' GROUP BY league)
"""

STANDINGS_FOR_DATE_SQL = f"""
WITH {_REPLIES_CTE}
SELECT * FROM for_date
"""

STANDINGS_MONTH_CHANGE_SQL = f"""
WITH {_REPLIES_CTE},
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league, asof_date, team
                                              ORDER BY rank ASC NULLS LAST, pts ASC NULLS FIRST, gp ASC NULLS FIRST) AS k
                 FROM for_date WHERE team IS NOT NULL) WHERE k = 1
),
a AS (SELECT league, latest FROM lastd)
SELECT n.league, n.team, n.pts AS pts_now, p.pts AS pts_prior, n.pts - p.pts AS pts_gained, n.gp - p.gp AS gp_gained,
       n.rank AS rank_now, p.rank AS rank_prior
FROM one n JOIN a ON n.league = a.league AND n.asof_date = a.latest
JOIN one p ON p.league = n.league AND p.team = n.team
 AND p.asof_date = CASE WHEN a.latest = last_day(a.latest) THEN last_day(a.latest - INTERVAL 1 MONTH)
                        ELSE CAST(a.latest - INTERVAL 1 MONTH AS DATE) END
"""

STANDINGS_SLICES_SQL = f"""
WITH {_REPLIES_CTE},
cur AS (SELECT f.* FROM for_date f JOIN lastd a ON f.league = a.league AND f.asof_date = a.latest),
s AS (
  SELECT *, 'league' AS scope, 'all' AS slice FROM cur
  UNION ALL SELECT *, 'conference', conference FROM cur WHERE conference IN ('Eastern', 'Western')
  UNION ALL SELECT *, 'division', division FROM cur WHERE division IN ('Metropolitan', 'Atlantic', 'Central', 'Pacific')
)
SELECT league, scope, slice, conference, division, team, team_abbv, gp, w, l, ot, pts, pts_pct FROM s
"""

DIVISION_LEADERS_DAILY_SQL = f"""
WITH {_REPLIES_CTE},
d AS (SELECT * FROM counted WHERE division IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY league, date, division
             ORDER BY pts DESC NULLS LAST, rank ASC NULLS LAST, team ASC NULLS LAST) AS k,
         count(*) OVER (PARTITION BY league, date, division) AS teams,
         count(pts) OVER (PARTITION BY league, date, division) AS scored
  FROM d
),
second AS (
  SELECT league, date, division, pts AS second_pts FROM (
    SELECT *, row_number() OVER (PARTITION BY league, date, division ORDER BY pts DESC NULLS LAST) AS j FROM d) WHERE j = 2
)
SELECT r.league, r.date, r.division, r.conference, r.team, r.pts, r.teams::BIGINT AS teams,
       CASE WHEN r.scored >= 2 THEN r.pts - s.second_pts END AS margin
FROM ranked r LEFT JOIN second s ON s.league = r.league AND s.date = r.date AND s.division = r.division
WHERE r.k = 1
"""
