"""Exact order statistics without gathering a group into one task.

`kth_smallest` finds, per group, the k-th smallest value exactly.  While a
group's candidate range holds many rows, it counts rows per value bucket
(a partial aggregate: only bucket counts reach the driver), keeps the one
bucket that holds rank k and repeats inside it.  Once a group's range
holds at most `exact_limit` rows, those rows are ranked with a window,
which is then bounded by `exact_limit` whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(v: Column, lo: float, hi: float, bins: int) -> Column:
    scaled = F.floor((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins))
    return F.least(F.greatest(scaled, F.lit(0)), F.lit(bins - 1)).cast("int")


def kth_smallest(df: DataFrame, group: str, value: str, ranks: dict, exact_limit: int = 50_000,
                 bins: int = 1024) -> dict:
    """{group value: k-th smallest `value`} for each group in `ranks`
    (k counted from 1; NULL values are ignored)."""
    v = F.col(value)
    g = F.col(group)
    conds: dict = {key: [] for key in ranks}
    want = dict(ranks)
    result: dict = {}
    base = df.where(v.isNotNull()).select(group, value)
    while True:
        active = [key for key in want if key not in result]
        if not active:
            break
        restrict = None
        for key in active:
            c = g == F.lit(key)
            for extra in conds[key]:
                c = c & extra
            restrict = c if restrict is None else restrict | c
        rows = base.where(restrict)
        stats = {r[group]: r for r in rows.groupBy(group).agg(
            F.count(F.lit(1)).alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi")).collect()}
        small, wide = [], []
        for key in active:
            st = stats.get(key)
            if st is None or want[key] < 1 or want[key] > st["n"]:
                result[key] = None
            elif st["lo"] == st["hi"]:
                result[key] = float(st["lo"])
            elif st["n"] <= exact_limit:
                small.append(key)
            else:
                wide.append(key)
        if small:
            sel = None
            for key in small:
                c = g == F.lit(key)
                for extra in conds[key]:
                    c = c & extra
                sel = c if sel is None else sel | c
            w = Window.partitionBy(group).orderBy(value)
            ranked = rows.where(sel).withColumn("__r", F.row_number().over(w))
            pick = F.create_map(*[x for key in small for x in (F.lit(key), F.lit(want[key]))])
            for r in ranked.where(F.col("__r") == F.element_at(pick, g)).collect():
                result[r[group]] = float(r[value])
        if wide:
            exprs = []
            for key in wide:
                st = stats[key]
                exprs.append((key, st["lo"], st["hi"]))
            bucket = None
            for key, lo, hi in exprs:
                b = F.when(g == F.lit(key), _bucket(v, lo, hi, bins))
                bucket = b if bucket is None else F.coalesce(bucket, b)
            counts = rows.where(g.isin(wide)).groupBy(group, bucket.alias("__b")).count().collect()
            per: dict = {}
            for r in counts:
                per.setdefault(r[group], []).append((r["__b"], r["count"]))
            for key, lo, hi in exprs:
                seen = 0
                for b, n in sorted(per.get(key, [])):
                    if seen + n >= want[key]:
                        conds[key].append(_bucket(v, lo, hi, bins) == F.lit(b))
                        want[key] -= seen
                        break
                    seen += n
    return result


def median(df: DataFrame, value: str, **kw) -> float | None:
    """The exact median (mean of the two middle values for an even count)."""
    one = df.select(F.lit(0).alias("__g"), value)
    n = one.where(F.col(value).isNotNull()).count()
    if n == 0:
        return None
    lo = kth_smallest(one, "__g", value, {0: (n + 1) // 2}, **kw)[0]
    if n % 2:
        return lo
    # The next in order: the same value again, or the smallest above it.
    up_to, above = one.agg(F.count(F.when(F.col(value) <= lo, 1)), F.min(F.when(F.col(value) > lo, F.col(value)))).first()
    return lo if up_to > n // 2 else (lo + float(above)) / 2
