"""Activity reports over events and their businesses: heat maps, leader boards, rollups.

Events are counted per business before they meet the listing. Category reports
count extract rows (one per event and category item) without materialising
them: only the counts are exploded into items. A hot business then adds one
pre-counted row per group instead of one row per visit and item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_lake.functions.lists import split_list
from activity_lake.functions.periods import Period, period, span
from activity_lake.functions.text import code_points, words
from activity_lake.functions.times import event_day, event_hour
from activity_lake.operators.enrich import counted_events, events, timed_events


def per_category(counted: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Turn counts keyed by a packed ``categories`` string into counts per item.

    ``counted`` holds ``keys``, ``categories`` and additive ``measures``. Each
    row repeats its measures once per item; NULL lists give nothing.
    """
    items = counted.select(*keys, F.explode(split_list("categories")).alias("category"), *measures)
    return items.groupBy(*keys, "category").agg(*[F.sum(m).alias(m) for m in measures])


def top_per_group(df: DataFrame, group: list[str], order: list, n: int,
                  rank_name: str = "rank", dense: bool = False) -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``, numbered from 1.

    Groups are small here (one per city or category after aggregation), so a
    window per group sorts only that group's aggregated rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    fn = F.dense_rank() if dense else F.row_number()
    return df.withColumn(rank_name, fn.over(w).cast("int")).where(F.col(rank_name) <= n)


def month() -> Column:
    """Month of an event as ``YYYY-MM``."""
    return F.date_format("date", "yyyy-MM")


def checkins_by_hour_city(checkin: DataFrame, business: DataFrame, when: str | Period) -> DataFrame:
    """Visits per city and hour (hour known)."""
    counted = counted_events("checkin", checkin, business, ["city"], when, {"hour": F.col("hour")})
    return (counted.where(F.col("hour").isNotNull())
            .groupBy("city", "hour").agg(F.sum("visits").alias("visits")))


def checkins_weekday_hour(checkin: DataFrame, business: DataFrame) -> DataFrame:
    """Visits per city, ISO weekday (1 Monday .. 7 Sunday) and hour."""
    keys = {"weekday": F.weekday("date") + 1, "hour": F.col("hour")}
    counted = counted_events("checkin", checkin, business, ["city"], keys=keys)
    return (counted.where(F.col("hour").isNotNull())
            .groupBy("city", "weekday", "hour").agg(F.sum("visits").alias("visits")))


def category_month_activity(checkin: DataFrame, review: DataFrame, tip: DataFrame, business: DataFrame,
                            when: str | Period) -> DataFrame:
    """Extract rows per month and category, one count column per entity."""
    measures = {"checkins": ("checkin", checkin), "reviews": ("review", review), "tips": ("tip", tip)}
    tagged = []
    for measure, (name, raw) in measures.items():
        counted = counted_events(name, raw, business, ["categories"], when, {"month": month()})
        tagged.append(counted.groupBy("month", "categories")
                      .agg(*[(F.sum("visits") if m == measure else F.lit(0).cast("long")).alias(m) for m in measures]))
    allc = tagged[0].unionByName(tagged[1]).unionByName(tagged[2])
    return per_category(allc, ["month"], list(measures))


def top_categories_per_city(checkin: DataFrame, business: DataFrame, when: str | Period, n: int = 5) -> DataFrame:
    """The ``n`` categories with most extract rows in each city."""
    per = per_category(counted_events("checkin", checkin, business, ["city", "categories"], when), ["city"], ["visits"])
    top = top_per_group(per, ["city"], [F.col("visits").desc(), F.col("category").asc()], n)
    return top.select("city", "rank", "category", "visits")


def distinct_reviews(review: DataFrame) -> DataFrame:
    """One row per review_id (re-delivered copies are identical)."""
    return review.dropDuplicates(["review_id"])


def business_review_summary(review: DataFrame) -> DataFrame:
    """Per business: distinct reviews, their mean stars, first and last review day."""
    r = distinct_reviews(review).where(F.col("business_id").isNotNull())
    day = event_day("date")
    return r.groupBy("business_id").agg(
        F.count("*").alias("reviews"), F.avg("stars").alias("mean_stars"),
        F.min(day).alias("first_date"), F.max(day).alias("last_date"))


def stars_drift(business: DataFrame, review: DataFrame, min_rated: int = 20,
                min_gap: float = 1.0) -> DataFrame:
    """Businesses whose listed stars differ from their reviews' mean by ``min_gap`` or more."""
    listed = business.groupBy("business_id").agg(F.max("stars").alias("listed_stars"))
    rated = (distinct_reviews(review).where(F.col("stars").isNotNull() & F.col("business_id").isNotNull())
             .groupBy("business_id").agg(F.avg("stars").alias("mean_review_stars"),
                                         F.count("*").alias("rated")))
    return (listed.join(rated, "business_id")
            .where((F.col("rated") >= min_rated)
                   & (F.abs(F.col("listed_stars") - F.col("mean_review_stars")) >= min_gap))
            .select("business_id", "listed_stars", "mean_review_stars", "rated"))


def review_votes_by_category(review: DataFrame, business: DataFrame) -> DataFrame:
    """Extract rows and summed votes per year and category (dated reviews only)."""
    votes = ("useful", "funny", "cool")
    counted = (counted_events("review", review, business, ["categories"], keys={"year": F.year("date")}, sums=votes)
               .where(F.col("year").isNotNull()).withColumnRenamed("visits", "reviews").fillna(0, list(votes)))
    return per_category(counted, ["year"], ["reviews", *votes])


def busiest_days_per_city(checkin: DataFrame, business: DataFrame, when: str | Period, n: int = 3) -> DataFrame:
    """The ``n`` days with most visits per city; ties go to the earlier day."""
    counted = counted_events("checkin", checkin, business, ["city"], when, {"date": F.col("date")})
    per_day = counted.groupBy("city", "date").agg(F.sum("visits").alias("visits"))
    top = top_per_group(per_day, ["city"], [F.col("visits").desc(), F.col("date").asc()], n)
    return top.select("city", "rank", "date", "visits")


def business_rank_in_city(checkin: DataFrame, business: DataFrame, when: str | Period,
                          n: int = 10) -> DataFrame:
    """Each month's and city's most visited businesses, dense-ranked by visits.

    Visits are counted per business and month before the join, so the join
    sees one row per business and month instead of one per visit.
    """
    p = period(when)
    day = event_day("event_time_text")
    per = (events("checkin", checkin).select("business_id", day.alias("date"))
           .where(p.contains("date"))
           .groupBy("business_id", F.date_format("date", "yyyy-MM").alias("month"))
           .agg(F.count("*").alias("n")))
    joined = per.join(business.select("business_id", "city"), "business_id")
    visits = joined.groupBy("month", "city", "business_id").agg(F.sum("n").alias("visits"))
    top = top_per_group(visits, ["month", "city"], [F.col("visits").desc()], n, dense=True)
    return top.select("month", "city", "business_id", "visits", "rank")


def rolling_7day_checkins(checkin: DataFrame) -> DataFrame:
    """Per business and active day: that day's visits and the trailing 7 days' visits."""
    day = event_day("event_time_text")
    daily = (events("checkin", checkin).select("business_id", day.alias("date"))
             .where(F.col("business_id").isNotNull() & F.col("date").isNotNull())
             .groupBy("business_id", "date").agg(F.count("*").alias("day_visits")))
    w = Window.partitionBy("business_id").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return daily.withColumn("visits_7d", F.sum("day_visits").over(w))


def month_over_month_category(checkin: DataFrame, business: DataFrame, when: str | Period) -> DataFrame:
    """Visits per category and month of a year, with the previous month's and growth."""
    p = period(when)
    wide = span(f"{p.start.year - 1}-12", p.label)  # the first month is compared with the one before
    counted = counted_events("checkin", checkin, business, ["categories"], wide, {"month": month()})
    per = per_category(counted, ["month"], ["visits"])
    prev = per.select("category",
                      F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1),
                                    "yyyy-MM").alias("month"),
                      F.col("visits").alias("prev_visits"))
    cur = per.where((F.col("month") >= p.start.strftime("%Y-%m"))
                    & (F.col("month") < p.end.strftime("%Y-%m")))
    out = cur.join(prev, ["category", "month"], "left").fillna(0, ["prev_visits"])
    growth = F.when(F.col("prev_visits") != 0,
                    (F.col("visits") - F.col("prev_visits")) / F.col("prev_visits"))
    return out.select("category", "month", "visits", "prev_visits", growth.alias("growth"))


def business_first_last_activity(checkin: DataFrame, review: DataFrame, tip: DataFrame) -> DataFrame:
    """Per business: counts of each kind of event and first and last event day."""
    parts = []
    for name, raw, col in (("checkin", checkin, "checkins"), ("review", review, "reviews"),
                           ("tip", tip, "tips")):
        ev = events(name, raw).where(F.col("business_id").isNotNull())
        day = event_day("event_time_text")
        parts.append(ev.groupBy("business_id").agg(
            *[(F.count("*") if c == col else F.lit(0).cast("long")).alias(c)
              for c in ("checkins", "reviews", "tips")],
            F.min(day).alias("first_date"), F.max(day).alias("last_date")))
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.groupBy("business_id").agg(
        F.sum("checkins").alias("checkins"), F.sum("reviews").alias("reviews"),
        F.sum("tips").alias("tips"), F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"))


def user_activity(review: DataFrame, tip: DataFrame) -> DataFrame:
    """Per user: distinct reviews, tips, mean stars given, first and last active day."""
    r = distinct_reviews(review).groupBy("user_id").agg(
        F.count("*").alias("reviews"), F.lit(0).cast("long").alias("tips"),
        F.sum("stars").alias("stars_sum"), F.count("stars").alias("stars_n"),
        F.min(event_day("date")).alias("first_date"), F.max(event_day("date")).alias("last_date"))
    # Copies of a review share their date, so the review days above cover every row.
    t = tip.groupBy("user_id").agg(
        F.lit(0).cast("long").alias("reviews"), F.count("*").alias("tips"),
        F.lit(None).cast("double").alias("stars_sum"), F.lit(0).cast("long").alias("stars_n"),
        F.min(event_day("date")).alias("first_date"), F.max(event_day("date")).alias("last_date"))
    u = r.unionByName(t).groupBy("user_id").agg(
        F.sum("reviews").alias("reviews"), F.sum("tips").alias("tips"),
        F.sum("stars_sum").alias("stars_sum"), F.sum("stars_n").alias("stars_n"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    mean = F.when(F.col("stars_n") > 0, F.col("stars_sum") / F.col("stars_n"))
    return u.select("user_id", "reviews", "tips", mean.alias("mean_stars"), "first_date", "last_date")


def user_retention(review: DataFrame, tip: DataFrame) -> DataFrame:
    """Of the users first active in a month, how many are active in each month from then on.

    A user's months are gathered once; their number is bounded by the calendar.
    """
    active = review.select("user_id", "date").unionByName(tip.select("user_id", "date"))
    months = active.select("user_id", F.trunc(event_day("date"), "month").alias("month")).where("month IS NOT NULL")
    users = months.groupBy("user_id").agg(F.collect_set("month").alias("months"))
    cohorts = users.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    after = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = cohorts.groupBy("cohort", after.cast("int").alias("months_after")).agg(F.count("*").alias("active_users"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    return (counts.withColumn("cohort_users", size)
            .select("cohort", "months_after", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("share")))


def city_category_rollup(checkin: DataFrame, business: DataFrame, when: str | Period) -> DataFrame:
    """Extract rows per city and category, per city, and in total."""
    per = per_category(counted_events("checkin", checkin, business, ["city", "categories"], when), ["city"], ["visits"])
    rolled = per.rollup("city", "category").agg(F.sum("visits").alias("visits"),
                                               F.grouping_id().alias("g"))
    level = (F.when(F.col("g") == 0, "city_category").when(F.col("g") == 1, "city")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "city", "category", F.col("visits").cast("long"))


def hour_pivot_by_business(checkin: DataFrame, when: str | Period) -> DataFrame:
    """One row per business: its visits in the period for each hour of day (h00..h23)."""
    p = period(when)
    t = F.col("event_time_text")
    ev = (events("checkin", checkin).where(F.col("business_id").isNotNull())
          .select("business_id", event_day(t).alias("date"), event_hour(t).alias("hour"))
          .where(p.contains("date") & F.col("hour").isNotNull()))
    piv = ev.groupBy("business_id").pivot("hour", list(range(24))).count().fillna(0)
    return piv.select("business_id", *[F.col(str(h)).cast("long").alias(f"h{h:02d}") for h in range(24)])


def geo_grid_density(review: DataFrame, business: DataFrame, cell: float = 0.1) -> DataFrame:
    """Reviews and distinct businesses per latitude/longitude grid cell (lower edges).

    Reviews are counted per business before the join with located listings.
    """
    per_business = review.where(F.col("business_id").isNotNull()) \
        .groupBy("business_id").agg(F.count("*").alias("n"))
    scale = round(1 / cell)
    located = business.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) \
        .select("business_id",
                (F.floor(F.col("latitude") * scale) / scale).alias("cell_lat"),
                (F.floor(F.col("longitude") * scale) / scale).alias("cell_lon"))
    joined = per_business.join(located, "business_id")
    return joined.groupBy("cell_lat", "cell_lon").agg(
        F.sum("n").alias("reviews"), F.count_distinct("business_id").alias("businesses"))


def review_length_by_stars(review: DataFrame) -> DataFrame:
    """Per rating: distinct reviews, mean and longest text length in code points."""
    r = distinct_reviews(review.select("review_id", "stars", code_points("text").alias("length")))
    return r.groupBy("stars").agg(F.count("*").alias("reviews"), F.avg("length").alias("mean_length"),
                                  F.max("length").alias("max_length"))


def tip_compliments_by_hour(tip: DataFrame) -> DataFrame:
    """Tips and summed compliments per hour of day (hour known)."""
    h = event_hour("date")
    return (tip.select(h.alias("hour"), "compliment_count").where(F.col("hour").isNotNull())
            .groupBy("hour").agg(F.count("*").alias("tips"),
                                 F.coalesce(F.sum("compliment_count"), F.lit(0)).alias("compliments")))


def top_words_by_category(review: DataFrame, business: DataFrame, when: str | Period, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words of review text per category.

    Words are counted per business, then per packed ``categories`` string, then
    spread over the items and ranked within each category.
    """
    w = timed_events("review", review, when).select("business_id", F.explode(words("review_text")).alias("word"))
    per_business = w.groupBy("business_id", "word").agg(F.count("*").alias("n"))
    counted = (per_business.join(business.select("business_id", "categories"), "business_id")
               .groupBy("categories", "word").agg(F.sum("n").alias("occurrences")))
    per = per_category(counted, ["word"], ["occurrences"])
    top = top_per_group(per, ["category"], [F.col("occurrences").desc(), F.col("word").asc()], n)
    return top.select("category", "rank", "word", "occurrences")
