"""Sessions, active-user counts over trailing dates, and user attributes with history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import columns as C

ATTRIBUTES = ("gender", "age", "country", "city", "os", "source", "exp_group")


def user_sessions(feed: DataFrame, messages: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Sessions per user over both logs; a break longer than ``pause`` starts a new one.

    Rows are first summed per user and time, so the busiest account takes at
    most one row for each second into the session step.
    """
    columns = ["user_id", "time", "views", "likes", "messages_sent"]
    none = F.lit(0).cast("long")
    views = feed.select("user_id", "time", C.is_view().cast("long").alias("views"), C.is_like().cast("long").alias("likes"), none.alias("messages_sent"))
    sent = messages.select("user_id", "time", none.alias("views"), none.alias("likes"), F.lit(1).cast("long").alias("messages_sent"))
    moments = views.unionByName(sent).groupBy("user_id", "time")
    moments = moments.agg(*[F.coalesce(F.sum(c), none).alias(c) for c in columns[2:]], F.count("*").alias("actions"))
    session = F.session_window("time", pause)  # windows that touch are one session, so a pause of exactly that length joins
    return (
        moments.groupBy("user_id", session.alias("_session"))
        .agg(
            F.min("time").alias("session_start"),
            F.max("time").alias("session_end"),
            *[F.sum(c).alias(c) for c in (*columns[2:], "actions")],
        )
        .drop("_session")
    )


def active_users(feed: DataFrame, messages: DataFrame, week: int = 7, month: int = 30) -> DataFrame:
    """Daily, weekly and monthly active users, new users and stickiness per product and date.

    A user counts from each active date until the window that it falls into has
    passed, or until the next active date takes over.  So trailing windows are
    running sums of arrivals and departures, and no user-day is copied for each
    date of a window.
    """
    days = [
        df.select(F.explode(F.array(F.lit(name), F.lit("all"))).alias("product"), "user_id", C.utc_date("time").alias("day"))
        for name, df in (("feed", feed), ("messenger", messages))
    ]
    days = days[0].unionByName(days[1]).distinct()
    own = Window.partitionBy("product", "user_id").orderBy("day")
    days = days.select("product", "day", F.lag("day").over(own).isNull().cast("long").alias("new"), F.lead("day").over(own).alias("next"))

    def departure(width: int):
        return F.least(F.col("next"), F.date_add("day", width))  # least() skips nulls

    zero, one = F.lit(0), F.lit(1)
    changes = F.array(
        F.struct(F.col("day").alias("day"), one.alias("dau"), F.col("new").alias("new_users"), one.alias("w"), one.alias("m")),
        F.struct(departure(week).alias("day"), zero.alias("dau"), zero.cast("long").alias("new_users"), (-one).alias("w"), zero.alias("m")),
        F.struct(departure(month).alias("day"), zero.alias("dau"), zero.cast("long").alias("new_users"), zero.alias("w"), (-one).alias("m")),
    )
    daily = days.select("product", F.inline(changes)).groupBy("product", "day").agg(*[F.sum(c).alias(c) for c in ("dau", "new_users", "w", "m")])
    so_far = Window.partitionBy("product").orderBy("day")  # one row per date
    daily = daily.withColumn("wau", F.sum("w").over(so_far)).withColumn("mau", F.sum("m").over(so_far)).where("dau > 0")
    return daily.select("product", "day", "dau", "wau", "mau", "new_users", (F.col("dau") / F.col("mau")).alias("stickiness"))


def user_history(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Each user's attributes with the dates from and to which they hold.

    A date's value is the largest one in the user's rows, else the last known
    one.  Dates with equal attributes form one period.
    """
    rows = feed.select("user_id", "time", *ATTRIBUTES).unionByName(messages.select("user_id", "time", *ATTRIBUTES))
    days = rows.groupBy("user_id", C.utc_date("time").alias("day")).agg(*[F.max(a).alias(a) for a in ATTRIBUTES])
    own = Window.partitionBy("user_id").orderBy("day")
    known = days.select("user_id", "day", *[F.last(a, ignorenulls=True).over(own).alias(a) for a in ATTRIBUTES])
    state = F.struct(*ATTRIBUTES)
    starts = known.withColumn("_before", F.lag(state).over(own)).where(~F.col("_before").eqNullSafe(state))
    return starts.select("user_id", F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(own), 1).alias("valid_to"), *ATTRIBUTES)


def activity_so_far(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Users and actions from midnight up to every quarter hour of a day, with the users at that time 1 and 7 days before.

    A user counts from their first quarter hour of a day on, so running sums over
    the day's 96 quarter hours replace distinct counts.
    """
    none = F.lit(None).cast("long")
    rows = feed.select(F.lit("feed").alias("product"), "user_id", "time", C.is_view().cast("long").alias("views"), C.is_like().cast("long").alias("likes"), none.alias("messages_sent"))
    rows = rows.unionByName(messages.select(F.lit("messenger").alias("product"), "user_id", "time", none.alias("views"), none.alias("likes"), F.lit(1).cast("long").alias("messages_sent")))
    quarter = F.floor(F.pmod(F.unix_seconds("time"), F.lit(86_400)) / 900).cast("int")
    counts = ["views", "likes", "messages_sent"]
    keys = ["product", "day", "quarter"]
    rows = rows.groupBy("product", C.utc_date("time").alias("day"), "user_id", quarter.alias("quarter")).agg(*[F.sum(c).alias(c) for c in counts])
    own = Window.partitionBy("product", "day", "user_id").orderBy("quarter")
    new = (F.row_number().over(own) == 1).cast("long")
    sums = rows.withColumn("users", new).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("users", *counts)])
    grid = sums.select("product", "day").distinct().withColumn("quarter", F.explode(F.sequence(F.lit(0), F.lit(95))))
    so_far = Window.partitionBy("product", "day").orderBy("quarter")
    zero = F.lit(0).cast("long")
    of = {"users": F.lit(True), "views": F.col("product") == "feed", "likes": F.col("product") == "feed", "messages_sent": F.col("product") == "messenger"}
    table = grid.join(sums, keys, "left").select(
        *keys, *[F.when(counted, F.coalesce(F.sum(c).over(so_far), zero)).alias(c) for c, counted in of.items()]
    )
    for days, name in ((1, "users_day_before"), (7, "users_week_before")):
        earlier = table.select("product", F.date_add("day", days).alias("day"), "quarter", F.col("users").alias(name))
        table = table.join(earlier, keys, "left")
    until = F.to_timestamp("day") + F.make_interval(mins=15 * (F.col("quarter") + 1))
    return table.select("product", "day", until.alias("until_time"), "users", *counts, "users_day_before", "users_week_before")
