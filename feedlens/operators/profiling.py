"""Data-quality audits and exploratory profiles of the feed.

Audits count nulls and repeated keys without changing the data.  Profiles
describe the audience (distinct attribute tuples of the last 31 dates), the
posts (per-post engagement over the whole history) and the users (per-user
engagement of the last 31 dates) with counts, quantiles, box statistics,
histograms and correlations.  Global constants such as a mean or the leading
country enter the plans as scalar subqueries, so nothing is collected to the
driver and Spark reuses the shared aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions import columns as C
from feedlens.functions import stats

PROFILE_COLUMNS = ["user_id", "gender", "os", "source", "age", "country", "city"]
POST_METRICS = ["views", "likes", "ctr", "post_life_days"]


def null_profile(tables: dict[str, DataFrame], schemas: dict[str, T.StructType]) -> DataFrame:
    """Nulls per column of every declared column, one scan per table."""
    out = None
    for name, df in tables.items():
        cols = [f.name for f in schemas[name].fields]
        counts = df.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in cols])
        part = counts.select(F.lit(name).alias("table_name"), F.inline(cells), F.col("_rows").alias("row_count"))
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_keys(feed: DataFrame, keys: tuple[str, ...] = ("user_id", "post_id", "action", "time")) -> DataFrame:
    """Keys recorded more than once, with the number of rows sharing them."""
    return feed.groupBy(*keys).agg(F.count("*").alias("num_duplicates")).where(F.col("num_duplicates") > 1)


def _last_dates(feed: DataFrame, as_of, days: int) -> DataFrame:
    as_of = C.as_date(as_of)
    return feed.where(C.day_range("time", as_of - dt.timedelta(days=days), as_of))


def user_profiles(feed: DataFrame, as_of="2025-05-03", days: int = 30) -> DataFrame:
    """Distinct attribute tuples of feed rows dated from as_of - days to as_of."""
    return _last_dates(feed, as_of, days).select(*PROFILE_COLUMNS).distinct()


def audience_composition(profiles: DataFrame, dims: tuple[str, ...] = ("gender", "os", "source")) -> DataFrame:
    """Profiles per value of each dimension, and the share of all profiles."""
    agg = profiles.groupingSets([[d] for d in dims], *dims).agg(
        F.count("*").alias("users"), *[F.grouping(d).alias(f"_g_{d}") for d in dims]
    )
    label = value = None
    for d in dims:
        on = F.col(f"_g_{d}") == 0
        label = F.when(on, F.lit(d)) if label is None else label.when(on, F.lit(d))
        v = F.col(d).cast("string")
        value = F.when(on, v) if value is None else value.when(on, v)
    total = profiles.select(F.count("*")).scalar()
    return agg.select(label.alias("dimension"), value.alias("value"), "users", C.percent("users", total).alias("pct"))


def leading_value(df: DataFrame, column: str) -> Column:
    """The most frequent value of ``column`` (ties to the smaller value), as a scalar subquery."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col(column)).limit(1).select(column).scalar()


def top_segments(profiles: DataFrame, k_countries: int = 5, k_cities: int = 7, k_rest: int = 7) -> DataFrame:
    """Top countries and cities of the profiles, with and without the leading country."""
    leader = leading_value(profiles, "country")
    rest = profiles.where(F.col("country").isNull() | (F.col("country") != leader))

    def top(base: DataFrame, column: str, k: int, name: str) -> DataFrame:
        total = base.select(F.count("*")).scalar()
        counts = base.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("users"))
        order = [F.col("users").desc(), F.col("value").asc_nulls_last()]
        best = counts.orderBy(*order).limit(k)
        return best.select(
            F.lit(name).alias("list"),
            F.row_number().over(Window.orderBy(*order)).alias("rank"),
            "value",
            "users",
            C.percent("users", total).alias("pct"),
        )

    parts = [
        top(profiles, "country", k_countries, "countries"),
        top(profiles, "city", k_cities, "cities"),
        top(rest, "country", k_rest, "countries_excl_leader"),
        top(rest, "city", k_rest, "cities_excl_leader"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def post_stats(feed: DataFrame) -> DataFrame:
    """Per post over the whole history: views, likes, CTR (percent) and lifetime in days.

    Partial aggregation runs before the shuffle, so the pinned post with a
    tenth of all rows costs each map task a single row.
    """
    agg = feed.groupBy("post_id").agg(
        C.views().alias("views"),
        C.likes().alias("likes"),
        F.min("time").alias("_first"),
        F.max("time").alias("_last"),
    )
    life = (F.unix_micros("_last") - F.unix_micros("_first")).cast("double") / F.lit(1e6 * 86400)
    return agg.select("post_id", "views", "likes", C.percent("likes", "views").alias("ctr"), life.alias("post_life_days"))


def _long(df: DataFrame, metrics: list[str], keys: tuple[str, ...] = ()) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return df.select(*keys, F.inline(cells))


def describe_post_metrics(posts: DataFrame) -> DataFrame:
    """count, mean, std, min, quartiles and max of each post metric."""
    return stats.describe(_long(posts, POST_METRICS), ["metric"])


def with_zscores(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add (x - mean) / sample std for each column (source -> new name); null when the std is 0.

    The means and deviations come from one scalar subquery attached as a
    column, so the statistics are computed once.
    """
    fields = []
    for c in columns:
        fields += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std")]
    stats_row = df.select(F.struct(*fields)).scalar()
    out = df.withColumn("_stats", stats_row)
    for c, name in columns.items():
        out = out.withColumn(name, F.try_divide(F.col(c) - F.col(f"_stats.{c}_mean"), F.col(f"_stats.{c}_std")))
    return out.drop("_stats")


def post_zscores(posts: DataFrame) -> DataFrame:
    return with_zscores(posts, {"views": "views_z", "likes": "likes_z"}).select("post_id", "views_z", "likes_z")


def quantile_bins(df: DataFrame, column: str, q: int = 4, name: str = "bin") -> DataFrame:
    """Add the quantile class 0..q-1 of ``column``: the number of inner quantile edges strictly below it.

    Edges are the interpolated i / q quantiles over all rows, so intervals are
    closed on the right, equal values share a class and a repeated edge leaves
    a class empty.
    """
    edges = stats.exact_percentiles(df, [], column, [i / q for i in range(1, q)]).select("_q").scalar()
    v = F.col(column).cast("double")
    bin_ = sum((F.element_at("_edges", i) < v).cast("int") for i in range(1, q))
    return df.withColumn("_edges", edges).withColumn(name, bin_.cast("int")).drop("_edges")


def post_view_quartiles(posts: DataFrame) -> DataFrame:
    """Quartile class 0-3 of each post's views."""
    return quantile_bins(posts, "views", 4).select("post_id", "views", "bin")


def qq_points(posts: DataFrame, n: int = 100) -> DataFrame:
    """Matching quantiles of standardised views and likes on the grid p = i / (n - 1)."""
    grid = [i / (n - 1) for i in range(n)]
    z = post_zscores(posts)
    qv = stats.exact_percentiles(z, [], "views_z", grid).select(F.col("_q").alias("_v"))
    ql = stats.exact_percentiles(z, [], "likes_z", grid).select(F.col("_q").alias("_l"))
    q = qv.withColumn("_l", ql.select("_l").scalar())
    return q.select(F.posexplode(F.arrays_zip("_v", "_l")).alias("i", "_z")).select(
        F.col("i").cast("int").alias("i"),
        (F.col("i") / F.lit(float(n - 1))).alias("p"),
        F.col("_z._v").alias("q_views"),
        F.col("_z._l").alias("q_likes"),
    )


def correlation_matrix(posts: DataFrame) -> DataFrame:
    """Pearson r of every pair of post lifetime, standardised views and likes, and CTR."""
    z = with_zscores(posts, {"views": "views_z", "likes": "likes_z"})
    metrics = ["post_life_days", "views_z", "likes_z", "ctr"]
    pairs = [(a, b) for i, a in enumerate(metrics) for b in metrics[i + 1 :]]
    aggs = []
    for a, b in pairs:
        n, r = stats.pearson(F.col(a), F.col(b))
        aggs += [n.alias(f"n_{a}_{b}"), r.alias(f"r_{a}_{b}")]
    wide = z.agg(*aggs)
    cells = F.array(
        *[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"n_{a}_{b}").alias("n"), F.col(f"r_{a}_{b}").alias("r")) for a, b in pairs]
    )
    return wide.select(F.inline(cells))


def post_box_stats(posts: DataFrame) -> DataFrame:
    return stats.box_stats(_long(posts, ["views", "likes", "ctr"]), ["metric"])


def user_engagement(feed: DataFrame, as_of="2025-05-03", days: int = 30) -> DataFrame:
    """Per user and attribute tuple of the last 31 dates: views, distinct posts and CTR.

    The country is reduced to the leading one (most user rows) or 'non-'
    followed by its name, null included.
    """
    keys = ["user_id", "age", "country", "os", "gender", "source"]
    users = _last_dates(feed, as_of, days).groupBy(*keys).agg(
        C.views().alias("views"), F.count_distinct("post_id").alias("unique_posts"), C.likes().alias("_likes")
    )
    users = users.withColumn("_leader", leading_value(users, "country"))
    leader = F.col("_leader")
    country = F.when(F.col("country") == leader, F.col("country")).otherwise(F.concat(F.lit("non-"), leader))
    return users.select(
        "user_id", "age", country.alias("country"), "os", "gender", "source", "views", "unique_posts",
        C.percent("_likes", "views").alias("ctr"),
    )


def histogram(df: DataFrame, column: str, bins: int = 20, by: str | None = None) -> DataFrame:
    """Equal-width histogram on edges shared by all groups; the last bin holds the maximum.

    Bin i covers [lo, hi) with lo = min + i * (max - min) / bins; every group
    gets all ``bins`` rows, empty ones with n = 0.
    """
    x = F.col(column).cast("double")
    keys = [by] if by else []
    bounds = df.select(F.struct(F.min(x).alias("lo"), F.max(x).alias("hi")).alias("_r")).scalar()
    data = df.where(x.isNotNull()).select(*keys, x.alias("_x")).withColumn("_r", bounds)
    lo_all, hi_all = F.col("_r.lo"), F.col("_r.hi")
    width = (hi_all - lo_all) / F.lit(float(bins))

    def edge(i: Column) -> Column:
        return F.when(i >= bins, hi_all).otherwise(lo_all + i * width)

    raw = F.when(width > 0, F.floor((F.col("_x") - lo_all) / width)).otherwise(F.lit(0)).cast("int")
    data = data.withColumn("_i", F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)))
    i, v = F.col("_i"), F.col("_x")
    data = data.withColumn(
        "bin", F.when(width == 0, i).when(v < edge(i), i - 1).when((v >= edge(i + 1)) & (i < bins - 1), i + 1).otherwise(i)
    )
    counts = data.groupBy(*keys, "bin").agg(F.count("*").alias("n")).alias("c")
    groups = df.select(*keys).distinct() if by else df.sparkSession.range(1).drop("id")
    skeleton = (
        groups.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
        .withColumn("_r", bounds)
        .alias("s")
    )
    cond = [F.col("s.bin") == F.col("c.bin")] + ([F.col(f"s.{by}").eqNullSafe(F.col(f"c.{by}"))] if by else [])
    joined = skeleton.join(counts, on=cond, how="left")
    b = F.col("s.bin")
    return joined.select(
        *([F.col(f"s.{by}").alias(by)] if by else []),
        b.alias("bin"),
        edge(b).alias("lo"),
        F.when(width > 0, edge(b + 1)).otherwise(lo_all).alias("hi"),
        F.coalesce(F.col("c.n"), F.lit(0)).alias("n"),
    )


def views_histogram(users: DataFrame, bins: int = 20) -> DataFrame:
    return histogram(users, "views", bins, by="source")


def engagement_by_segment(users: DataFrame) -> DataFrame:
    """Box statistics of user views and CTR within every value of country, gender, os and source."""
    dims = {"country": F.col("country"), "gender": F.col("gender").cast("string"), "os": F.col("os"), "source": F.col("source")}
    cells = F.array(
        *[
            F.struct(F.lit(d).alias("dimension"), v.alias("value"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("x"))
            for d, v in dims.items()
            for m in ("views", "ctr")
        ]
    )
    long = users.select(F.inline(cells))
    return stats.box_stats(long, ["dimension", "value", "metric"], value="x")


def age_ctr_grid(users: DataFrame, age_step: int = 5, ctr_step: float = 5.0) -> DataFrame:
    """User rows per source and 5-year x 5-point cell of age and CTR."""
    rows = users.where(F.col("age").isNotNull() & F.col("ctr").isNotNull())
    return rows.groupBy(
        "source",
        (F.lit(age_step) * F.floor(F.col("age") / age_step)).cast("int").alias("age_lo"),
        (F.lit(ctr_step) * F.floor(F.col("ctr") / ctr_step)).cast("double").alias("ctr_lo"),
    ).agg(F.count("*").alias("n"))


def age_density_by_source(profiles: DataFrame, max_age: int = 60, grid: int = 100) -> DataFrame:
    """Age density of profiles aged at most ``max_age`` per acquisition source, Scott's-rule bandwidth."""
    counts = profiles.where(F.col("age") <= max_age).groupBy("source", "age").agg(F.count("*").alias("n"))
    return stats.kernel_density(counts, ["source"], "age", "n", grid, "scott")


def post_joint_distribution(posts: DataFrame, bins: int = 20) -> DataFrame:
    """Cell counts of post views against likes on a bins x bins grid (the scatter behind the post review)."""
    return stats.joint_distribution(posts, "views", "likes", bins)


def size_cell(n: Column) -> Column:
    """The count with all but its three leading binary digits set to 0, so cells widen with size."""
    dropped = F.greatest(F.length(F.bin(n)) - 3, F.lit(0))
    return F.call_function("shiftleft", F.call_function("shiftright", n, dropped), dropped)


def post_scatter_by_quartile(posts: DataFrame) -> DataFrame:
    """Posts per cell of views and likes within each quartile of views."""
    return (
        quantile_bins(posts, "views", 4, "quartile")
        .groupBy("quartile", size_cell(F.col("views")).alias("views_lo"), size_cell(F.col("likes")).alias("likes_lo"))
        .agg(F.count("*").alias("n"))
    )
