"""Statistical tests and summaries as Spark aggregations.

Tests reduce their samples to sufficient statistics with one aggregation per
key (counts, means and variances; or counts per distinct value for ranks), so
samples of any size never leave the executors.  Tail probabilities come from
Apache Commons Math, which ships with Spark, through ``reflect``; they hold up
far into the tail because no ``1 - cdf`` is ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, a, b).cast("double")


def erfc(x: Column) -> Column:
    return F.reflect(F.lit(_ERF), F.lit("erfc"), x).cast("double")


def student_t_p_two_sided(t: Column, df: Column) -> Column:
    """Two-sided p of Student's t: I_x(df/2, 1/2) with x = df / (df + t^2)."""
    x = df / (df + t * t)
    ok = t.isNotNull() & df.isNotNull() & (df > 0)
    return F.when(ok, regularized_beta(x, df / F.lit(2.0), F.lit(0.5)))


def normal_p_two_sided(z: Column) -> Column:
    """min(1, erfc(z / sqrt 2)): two-sided p of a standard normal score."""
    return F.when(z.isNotNull(), F.least(F.lit(1.0), erfc(z / F.lit(2.0**0.5))))


def welch_from_moments(n_c: Column, m_c: Column, v_c: Column, n_t: Column, m_t: Column, v_t: Column):
    """Welch t (control minus target), Welch-Satterthwaite df and two-sided p."""
    a = v_c / n_c
    b = v_t / n_t
    se2 = a + b
    ok = (n_c >= 2) & (n_t >= 2) & (se2 > 0)
    t = F.when(ok, (m_c - m_t) / F.sqrt(se2))
    df = F.when(ok, se2 * se2 / (a * a / (n_c - 1) + b * b / (n_t - 1)))
    return t, df, student_t_p_two_sided(t, df)


def welch_test(
    df: DataFrame,
    value: str,
    arm: str = "arm",
    keys: Sequence[str] = (),
    control: str = "control",
    target: str = "target",
) -> DataFrame:
    """Welch's unequal-variance t-test between two arms, per key.

    Null values are skipped.  Output: keys, n_control, n_target, mean_control,
    mean_target, t, df, p; t, df and p are null when an arm has fewer than two
    values or both variances are 0.
    """
    x = F.col(value).cast("double")
    in_c = (F.col(arm) == control) & x.isNotNull()
    in_t = (F.col(arm) == target) & x.isNotNull()
    moments = df.groupBy(*keys).agg(
        F.count_if(in_c).alias("n_control"),
        F.count_if(in_t).alias("n_target"),
        F.avg(F.when(in_c, x)).alias("mean_control"),
        F.avg(F.when(in_t, x)).alias("mean_target"),
        F.var_samp(F.when(in_c, x)).alias("_v_c"),
        F.var_samp(F.when(in_t, x)).alias("_v_t"),
    )
    n_c = F.col("n_control").cast("double")
    n_t = F.col("n_target").cast("double")
    t, dof, p = welch_from_moments(n_c, F.col("mean_control"), F.col("_v_c"), n_t, F.col("mean_target"), F.col("_v_t"))
    return moments.select(
        *keys, "n_control", "n_target", "mean_control", "mean_target",
        t.alias("t"), dof.alias("df"), p.alias("p"),
    )


def count_below(counts: DataFrame, keys: Sequence[str], x: str, weight: str, ranges: int = 64) -> DataFrame:
    """Add ``<weight>_below``: the sum of ``weight`` over rows of the same key with a smaller ``x``.

    ``counts`` has one row per key and distinct x.  The values of each key
    are cut into ``ranges`` ranges at approximate quantiles; the total of each
    range gives every range its offset (a window over at most ``ranges`` rows
    per key) and the running sum runs inside each range.  So no window ever
    holds all values of a key, and the result is exact whatever the cut.
    """
    keys = list(keys)
    probs = [i / ranges for i in range(1, ranges)]
    edges = counts.groupBy(*keys).agg(F.percentile_approx(x, probs, 10_000).alias("_edges"))
    # One row of cuts per key; keys may be null (a key of their own), so joins are null-safe.
    cut = _join_on_keys(counts, F.broadcast(edges), keys)
    cut = cut.withColumn("_range", F.size(F.filter("_edges", lambda e: e < F.col(x)))).drop("_edges")
    totals = cut.groupBy(*keys, "_range").agg(F.sum(weight).alias("_range_total"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_offset", F.coalesce(F.sum("_range_total").over(before), F.lit(0.0))).drop("_range_total")
    cut = _join_on_keys(cut, F.broadcast(totals), [*keys, "_range"])
    inside = Window.partitionBy(*keys, "_range").orderBy(x).rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_offset") + F.coalesce(F.sum(weight).over(inside), F.lit(0.0))
    return cut.withColumn(f"{weight}_below", below).drop("_range", "_offset")


def mann_whitney(
    df: DataFrame,
    value: str,
    arm: str = "arm",
    keys: Sequence[str] = (),
    control: str = "control",
    target: str = "target",
) -> DataFrame:
    """Mann-Whitney U test of control against target, per key.

    Samples are reduced to counts per distinct value, then U of control =
    sum over values of a * (target values below + half the target values
    equal), with the tie-corrected normal approximation and continuity
    correction.  The count of target values below comes from
    :func:`count_below`, which never gathers all values of a key in one task.
    Output: keys, n_control, n_target, u, z, p.
    """
    keys = list(keys) or ["_all"]
    data = df if "_all" not in keys else df.withColumn("_all", F.lit(0))
    x = F.col(value).cast("double")
    counts = (
        data.where(x.isNotNull() & F.col(arm).isin(control, target))
        .groupBy(*keys, x.alias("_x"))
        .agg(
            F.count_if(F.col(arm) == control).cast("double").alias("_a"),
            F.count_if(F.col(arm) == target).cast("double").alias("_b"),
        )
    )
    counts = count_below(counts, keys, "_x", "_b")
    k = F.col("_a") + F.col("_b")
    sums = counts.groupBy(*keys).agg(
        F.sum("_a").alias("_n_c"),
        F.sum("_b").alias("_n_t"),
        F.sum(F.col("_a") * (F.col("_b_below") + F.col("_b") / 2)).alias("u"),
        F.sum(k * k * k - k).alias("_ties"),
    )
    n_c, n_t = F.col("_n_c"), F.col("_n_t")
    n = n_c + n_t
    var = n_c * n_t / 12 * (n + 1 - F.try_divide(F.col("_ties"), n * (n - 1)))
    ok = (n_c > 0) & (n_t > 0) & (var > 0)
    z = F.when(ok, (F.abs(F.col("u") - n_c * n_t / 2) - 0.5) / F.sqrt(var))
    out_keys = [k for k in keys if k != "_all"]
    return sums.select(
        *out_keys,
        n_c.cast("long").alias("n_control"),
        n_t.cast("long").alias("n_target"),
        F.when((n_c > 0) & (n_t > 0), F.col("u")).alias("u"),
        z.alias("z"),
        normal_p_two_sided(z).alias("p"),
    )


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], ranges: int = 64) -> DataFrame:
    """Exact, linearly interpolated percentiles per key, as an array ``_q`` in the order of ``probs``.

    The value at position p * (n - 1) of the sorted non-null values, as
    ``percentile`` computes it, but without gathering a key's values in one
    task: values are counted per distinct value, each distinct value learns
    the ranks it covers from :func:`count_below`, and keeps the requested
    positions that fall in its span.  Null values are skipped; nulls are a
    key of their own.  Output: one row per key with a non-null value.
    """
    keys = list(keys)
    work = keys or ["_all"]
    data = df if keys else df.withColumn("_all", F.lit(0))
    x = F.col(value).cast("double")
    counts = data.where(x.isNotNull()).groupBy(*work, x.alias("_x")).agg(F.count("*").cast("double").alias("_c"))
    counts = count_below(counts, work, "_x", "_c", ranges)
    totals = counts.groupBy(*work).agg(F.sum("_c").alias("_n"))
    sides = totals.select(*[F.col(k).alias(f"_t{i}") for i, k in enumerate(work)], "_n")
    cond = [counts[k].eqNullSafe(sides[f"_t{i}"]) for i, k in enumerate(work)]
    spans = counts.join(F.broadcast(sides), on=cond, how="inner")  # one row per key
    first, last = F.col("_c_below"), F.col("_c_below") + F.col("_c")
    wanted = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])
    marks = F.transform(
        wanted,
        lambda t: F.struct(
            t["i"].alias("i"),
            (t["p"] * (F.col("_n") - 1)).alias("pos"),
            F.floor(t["p"] * (F.col("_n") - 1)).alias("lo"),
            F.ceil(t["p"] * (F.col("_n") - 1)).alias("hi"),
        ),
    )
    hit = lambda r: (r >= first) & (r < last)
    found = F.filter(marks, lambda m: hit(m["lo"]) | hit(m["hi"]))
    rows = spans.select(*work, "_x", "_c_below", "_c", F.explode(found).alias("_m"))
    per_p = rows.groupBy(*work, F.col("_m.i").alias("i"), F.col("_m.pos").alias("pos"), F.col("_m.lo").alias("lo")).agg(
        F.max(F.when(hit(F.col("_m.lo")), F.col("_x"))).alias("_xlo"),
        F.max(F.when(hit(F.col("_m.hi")), F.col("_x"))).alias("_xhi"),
    )
    q = F.col("_xlo") + (F.col("pos") - F.col("lo")) * (F.col("_xhi") - F.col("_xlo"))
    # At most len(probs) rows per key are gathered into its array.
    out = per_p.groupBy(*work).agg(F.array_sort(F.collect_list(F.struct("i", q.alias("q")))).alias("_s"))
    out = out.select(*work, F.transform("_s", lambda e: e["q"]).alias("_q"))
    return out.drop("_all") if not keys else out


def quartiles(c: Column) -> Column:
    """Exact, linearly interpolated 25th, 50th and 75th percentiles (an aggregate)."""
    return F.percentile(c, [0.25, 0.5, 0.75])


def box_stats(long: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Box-plot statistics per key of a long table of values.

    q1, median, q3 are interpolated at p * (n - 1); whiskers are the most
    extreme values within 1.5 IQR of the quartiles; outliers counts the values
    beyond them.  Nulls are skipped; a group of nulls has n = 0.  Two aggregations: quartiles per key,
    then the whiskers on a join back by key.
    """
    x = F.col(value).cast("double")
    data = long.select(*keys, x.alias("_v"))
    q = exact_percentiles(data, keys, "_v", [0.25, 0.5, 0.75])
    q = q.select(*keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    sizes = data.groupBy(*keys).agg(F.count("_v").alias("n"))
    q = _join_on_keys(sizes, q, keys, "left")
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - 1.5 * iqr
    hi = F.col("q3") + 1.5 * iqr
    # Group values may be null (a group of their own), so the join back is null-safe.
    limits = q.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "n", "q1", "median", "q3")
    cond = [data[k].eqNullSafe(limits[f"_key{i}"]) for i, k in enumerate(keys)]
    joined = data.join(limits, on=cond, how="inner")
    return joined.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("_v") >= lo, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= hi, F.col("_v"))).alias("upper_whisker"),
        F.count_if((F.col("_v") < lo) | (F.col("_v") > hi)).alias("outliers"),
    )


def describe(long: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per key; nulls skipped, a group of nulls has n = 0."""
    x = F.col(value).cast("double")
    data = long.select(*keys, x.alias("_v"))
    moments = data.groupBy(*keys).agg(
        F.count("_v").alias("n"),
        F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("std"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
    )
    out = _join_on_keys(moments, exact_percentiles(data, keys, "_v", [0.25, 0.5, 0.75]), keys, "left")
    return out.select(
        *keys, "n", "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"),
        "max",
    )


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join two per-key tables whose keys may be null (a key of its own)."""
    keys = list(keys)
    if not keys:
        return left.join(right, how=how)
    r = right.select(*[F.col(k).alias(f"_r{i}") for i, k in enumerate(keys)], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r{i}"]) for i, k in enumerate(keys)]
    return left.join(r, on=cond, how=how).drop(*[f"_r{i}" for i in range(len(keys))])


def pearson(a: Column, b: Column) -> tuple[Column, Column]:
    """(n, r) aggregates of the Pearson correlation over rows where both are non-null.

    r is null when n < 2 or either side has zero variance; it is clamped to
    [-1, 1] against rounding.
    """
    both = a.isNotNull() & b.isNotNull()
    aa = F.when(both, a.cast("double"))
    bb = F.when(both, b.cast("double"))
    n = F.count_if(both)
    r = F.try_divide(F.covar_samp(aa, bb), F.stddev_samp(aa) * F.stddev_samp(bb))
    r = F.when(n >= 2, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return n, r


def kernel_density(counts: DataFrame, keys: Sequence[str], x: str = "age", n: str = "n", grid: int = 100,
                   bandwidth: str | float = "scott") -> DataFrame:
    """Gaussian kernel density per key from value counts, on ``grid`` points spanning each key's range.

    ``counts`` holds one row per key and value with its count, so the cost
    depends on the number of distinct values, not of observations.  The
    bandwidth is the weighted sample std times n ** -1/5 ("scott") or times a
    fixed factor.  Keys with fewer than two distinct values are left out.
    Output: keys, k, x (the grid point) and density.
    """
    import math

    keys = list(keys)
    a = F.col(x).cast("double")
    w = F.col(n).cast("double")
    st = counts.groupBy(*keys).agg(
        F.sum(w).alias("_m"), F.sum(w * a).alias("_s1"), F.sum(w * a * a).alias("_s2"),
        F.min(a).alias("_lo"), F.max(a).alias("_hi"), F.count("*").alias("_values"),
    )
    var = (F.col("_s2") - F.col("_s1") * F.col("_s1") / F.col("_m")) / (F.col("_m") - 1)
    std = F.sqrt(F.greatest(var, F.lit(0.0)))
    factor = F.pow(F.col("_m"), F.lit(-0.2)) if bandwidth == "scott" else F.lit(float(bandwidth))
    st = st.where(F.col("_values") >= 2).select(*keys, "_m", "_lo", "_hi", (factor * std).alias("_h"))
    points = st.select(*keys, "_m", "_h", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("k"))
    points = points.withColumn("_x", F.col("_lo") + F.col("k") * (F.col("_hi") - F.col("_lo")) / F.lit(grid - 1))
    # Grid points x distinct values of the same key: bounded by grid x distinct values.
    # Null is a key of its own, so the join is null-safe.
    vals = counts.select(*[F.col(k).alias(f"_v{i}") for i, k in enumerate(keys)], a.alias("_a"), w.alias("_w"))
    cond = [points[k].eqNullSafe(vals[f"_v{i}"]) for i, k in enumerate(keys)]
    joined = points.join(vals, on=cond, how="inner")
    u = (F.col("_x") - F.col("_a")) / F.col("_h")
    dens = joined.groupBy(*keys, "k", "_x", "_m", "_h").agg(F.sum(F.col("_w") * F.exp(-u * u / 2)).alias("_s"))
    return dens.select(
        *keys, F.col("k").cast("int").alias("k"), F.col("_x").alias(x),
        (F.col("_s") / (F.col("_m") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def joint_distribution(df: DataFrame, x: str, y: str, bins: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """Two-dimensional histogram: equal-width bins on both axes over the global ranges.

    Bin i of an axis covers [lo + i * w, lo + (i + 1) * w), the last bin holds
    the maximum.  One row per group and non-empty cell with its bounds and
    count; rows with a null coordinate are left out.
    """
    by = list(by)
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    rows = df.where(xv.isNotNull() & yv.isNotNull()).select(*by, xv.alias("_x"), yv.alias("_y"))
    rng = rows.select(
        F.struct(F.min("_x").alias("xlo"), F.max("_x").alias("xhi"), F.min("_y").alias("ylo"), F.max("_y").alias("yhi"))
    ).scalar()
    rows = rows.withColumn("_r", rng)

    def index(v: str, lo: str, hi: str):
        width = (F.col(f"_r.{hi}") - F.col(f"_r.{lo}")) / bins
        i = F.when(width > 0, F.floor((F.col(v) - F.col(f"_r.{lo}")) / width)).otherwise(F.lit(0))
        return F.least(F.greatest(i, F.lit(0)), F.lit(bins - 1)).cast("int"), width

    xi, xw = index("_x", "xlo", "xhi")
    yi, yw = index("_y", "ylo", "yhi")
    cells = rows.groupBy(*by, xi.alias("x_bin"), yi.alias("y_bin"), "_r").agg(F.count("*").alias("n"))
    return cells.select(
        *by, "x_bin", "y_bin",
        (F.col("_r.xlo") + F.col("x_bin") * xw).alias("x_lo"),
        (F.col("_r.xlo") + (F.col("x_bin") + 1) * xw).alias("x_hi"),
        (F.col("_r.ylo") + F.col("y_bin") * yw).alias("y_lo"),
        (F.col("_r.ylo") + (F.col("y_bin") + 1) * yw).alias("y_hi"),
        "n",
    )
