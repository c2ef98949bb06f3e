"""Category vocabularies and one-hot encodings.

A vocabulary is learned from the data as a small DataFrame of
(family, level, level_index, rows): the unpivot and the count run on the
executors with partial aggregation, so the driver only ever sees distinct
levels, never rows.  The encoders then turn the vocabulary into plain
column expressions (an indicator map, or the sparse list of hot slots),
which keeps encoding a single projection inside whole-stage codegen.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The four categorical families of a feature row, in encoded-column order.
FAMILIES = ("nationality", "constructorRef", "constructor_nationality", "country")


def level_counts(rows: DataFrame, families: Sequence[str] = FAMILIES,
                 by: Sequence[str] = ()) -> DataFrame:
    """(*by, family, level, rows) for every distinct non-NULL level."""
    long = rows.unpivot(list(by), list(families), "family", "level")
    return (long.where(F.col("level").isNotNull())
            .groupBy(*by, "family", "level")
            .agg(F.count(F.lit(1)).alias("rows")))


def category_vocabulary(rows: DataFrame, families: Sequence[str] = FAMILIES,
                        by: Sequence[str] = ()) -> DataFrame:
    """(*by, family, level, level_index, rows); levels numbered from 0 in
    ascending exact text order within each family."""
    counts = level_counts(rows, families, by)
    w = Window.partitionBy(*by, "family").orderBy("level")
    return counts.select(*by, "family", "level",
                         (F.row_number().over(w) - 1).cast("int").alias("level_index"), "rows")


def frequency_index(rows: DataFrame, families: Sequence[str] = FAMILIES) -> DataFrame:
    """(family, level, rows, level_index): most frequent level first, ties by text."""
    counts = level_counts(rows, families)
    w = Window.partitionBy("family").orderBy(F.desc("rows"), F.asc("level"))
    return counts.select("family", "level", "rows",
                         (F.row_number().over(w) - 1).cast("int").alias("level_index"))


def _indicator_of(src: Column):
    return lambda level: F.when(src == level, F.lit(1.0)).otherwise(F.lit(0.0))


def feature_name(family: str, level: str) -> str:
    return f"{family}_{level}"


class Vocabulary:
    """Ordered levels per family, the layout of the encoded columns and slots."""

    def __init__(self, levels: "OrderedDict[str, tuple[str, ...]]"):
        self.levels = levels

    @classmethod
    def collect(cls, vocabulary: DataFrame, families: Sequence[str] = FAMILIES) -> "Vocabulary":
        """Bring a (family, level) vocabulary DataFrame, one row for each level, to the driver."""
        rows = vocabulary.select("family", "level").distinct().collect()
        by_family: dict[str, list[str]] = {f: [] for f in families}
        for row in rows:
            if row["family"] in by_family:
                by_family[row["family"]].append(row["level"])
        return cls(OrderedDict((f, tuple(sorted(by_family[f]))) for f in families))

    @classmethod
    def from_levels(cls, levels: dict[str, Sequence[str]]) -> "Vocabulary":
        return cls(OrderedDict((f, tuple(sorted(v))) for f, v in levels.items()))

    @classmethod
    def union(cls, first: "Vocabulary", second: "Vocabulary") -> "Vocabulary":
        fams = list(first.levels) + [f for f in second.levels if f not in first.levels]
        return cls(OrderedDict(
            (f, tuple(sorted(set(first.levels.get(f, ())) | set(second.levels.get(f, ())))))
            for f in fams))

    def keys(self) -> list[str]:
        return [feature_name(f, lvl) for f, lvls in self.levels.items() for lvl in lvls]

    def pairs(self) -> list[tuple[str, str]]:
        return [(f, lvl) for f, lvls in self.levels.items() for lvl in lvls]

    @property
    def n_slots(self) -> int:
        return sum(len(v) for v in self.levels.values())

    def only(self, *families: str) -> "Vocabulary":
        return Vocabulary(OrderedDict((f, self.levels[f]) for f in families))

    def indicator_map(self, columns: dict[str, str] | None = None) -> Column:
        """map<string,double>: one key <family>_<level> per level, 1.0 where the
        row's family column holds exactly that text, else 0.0 (NULL gives 0.0)."""
        columns = columns or {}
        values = []
        for fam, lvls in self.levels.items():
            if not lvls:
                continue
            src = F.col(columns.get(fam, fam))
            values.append(F.transform(F.array(*[F.lit(v) for v in lvls]), _indicator_of(src)))
        keys = self.keys()
        if not keys:
            return F.create_map().cast("map<string,double>")
        return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.concat(*values))

    def indicator_columns(self, columns: dict[str, str] | None = None) -> list[Column]:
        """One 0.0/1.0 column per key, compared directly with the family
        columns (the wide export layout)."""
        columns = columns or {}
        return [F.when(F.col(columns.get(f, f)) == F.lit(lvl), F.lit(1.0)).otherwise(F.lit(0.0))
                .alias(feature_name(f, lvl)) for f, lvl in self.pairs()]

    def hot_slots(self, columns: dict[str, str] | None = None) -> tuple[Column, Column]:
        """(hot_slots array<int>, unseen int) for the row's family levels.

        Slots number levels across families in turn; a NULL level adds no
        slot, and a level outside the vocabulary adds none but is counted
        as unseen."""
        columns = columns or {}
        slots, unseen = [], []
        offset = 0
        for fam, lvls in self.levels.items():
            src = F.col(columns.get(fam, fam))
            if lvls:
                pos = F.array_position(F.array(*[F.lit(v) for v in lvls]), src)
            else:
                pos = F.lit(0).cast("long")
            slots.append(F.when(pos > 0, (pos - 1 + offset).cast("int")))
            unseen.append(F.when(src.isNotNull() & (F.coalesce(pos, F.lit(0)) == 0), 1).otherwise(0))
            offset += len(lvls)
        hot = F.array_compact(F.array(*slots))
        miss = unseen[0]
        for u in unseen[1:]:
            miss = miss + u
        return hot, miss.cast("int")
