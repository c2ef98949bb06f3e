"""One build of the era tables, shared by every job that reads them.

The joined, unencoded rows of both eras are computed in a single pass over
the raw tables (one scan of the lap table for both eras) and staged as
Parquet partitioned by era and by how far a result was matched.  Each later
step (vocabulary, encoding, model input, retention counts) reads the staged
rows, pruned by partition, instead of re-running the joins.  Staged rows are
removed when the session ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.encoding import Vocabulary
from paddock.plans.eras import ERAS, encode_rows, qualifying_results, vocabulary_of
from paddock.sources.feature_folder import LEAD_COLUMNS, write_wide
from paddock.sources.raw import RaceArchive
from paddock.workspace import removed_at_end, workspace_for


RETENTION_SCHEMA = ("era string, results_rows bigint, in_era_rows bigint, with_laps_rows bigint, "
                    "final_rows bigint, retained_share double")


def era_slug(era: str) -> str:
    return era.replace("-", "_")


class EraBuild:
    """Staged era rows, their vocabularies and the written feature folders."""

    def __init__(self, spark: SparkSession, root: str, workspace: str | None = None,
                 fmt: str | None = None, pit_stops: bool = False):
        self.spark = spark
        self.root = root
        self.archive = RaceArchive(spark, root, fmt)
        self.workspace = workspace_for(spark, root, workspace)
        self.pit_stops = pit_stops
        # Each build stages into its own folder, so two builds over the same
        # source (in one job or in concurrent jobs) never overwrite files the
        # other is still reading.
        self.run_tag = uuid.uuid4().hex[:12]
        self._staged: DataFrame | None = None
        self._input_id: str | None = None
        self._vocab: dict[str, Vocabulary] = {}

    def path(self, *parts: str) -> str:
        return "/".join([self.workspace, *parts])

    @property
    def has_staged(self) -> bool:
        return self._staged is not None

    def joined(self) -> DataFrame:
        """Both eras' joined rows as a plan, for jobs that read them once."""
        return qualifying_results(self.archive, ERAS, pit_stops=self.pit_stops)

    def _matches(self) -> DataFrame:
        """Both eras' results, matched in full or not, written once and read back."""
        if self._staged is None:
            rows = qualifying_results(self.archive, ERAS, pit_stops=self.pit_stops, unmatched=True)
            path = removed_at_end(self.spark, self.path("stage", self.run_tag))
            rows.write.mode("append").partitionBy("era", "matched").parquet(path)
            self._staged = self.spark.read.schema(rows.schema).parquet(path)
        return self._staged

    def staged(self) -> DataFrame:
        """Both eras' joined rows, written once and read back."""
        return self._matches().where(F.col("matched") == "all").drop("matched")

    def input_id(self) -> str:
        """Identifies the joined rows by their number and hashes, in whatever order they are."""
        if self._input_id is None:
            rows = self.staged()
            self._input_id = "-".join(str(v) for v in rows.agg(
                F.count(F.lit(1)), F.bit_xor(F.xxhash64(*sorted(rows.columns))),
                F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)"))).first())
        return self._input_id

    def rows(self, era: str) -> DataFrame:
        """One era's unencoded rows (partition-pruned read of the staged rows)."""
        return self.staged().where(F.col("era") == era)

    def vocabulary(self, era: str) -> Vocabulary:
        if era not in self._vocab:
            self._vocab[era] = vocabulary_of(self.rows(era).drop("era"))
        return self._vocab[era]

    def table(self, era: str) -> DataFrame:
        """The era's feature table in map form (lead columns and `indicators`)."""
        return encode_rows(self.rows(era), self.vocabulary(era))

    def feature_folder(self, era: str) -> str:
        return self.path("features", era_slug(era))

    def write_table(self, era: str, audit: bool = True) -> str:
        """Write the era's wide feature folder and, with `audit`, its
        retention counts (result counts after each match)."""
        path = self.feature_folder(era)
        write_wide(self.rows(era).select(*LEAD_COLUMNS, *self.vocabulary(era).indicator_columns()), path)
        if audit:
            self.write_retention({era: ERAS[era]})
        return path

    def write_retention(self, eras) -> None:
        """Retention counts of several eras, from the staged rows."""
        results = self.archive.read("results", "resultId").count()
        counts = {(r["era"], r["matched"]): r["count"] for r in self._matches().groupBy("era", "matched").count().collect()}
        for era in eras:
            all_, laps, driver = (counts.get((era, m), 0) for m in ("all", "laps", "driver"))
            row = (era, results, driver + laps + all_, laps + all_, all_, all_ / results if results else None)
            self.spark.createDataFrame([row], RETENTION_SCHEMA).write.mode("overwrite").parquet(
                self.path("audit", "retention", era_slug(era)))

    def written_table(self, era: str) -> DataFrame:
        """Write the era's folder, then return the same rows in map form from
        the staged rows (reading the export back would only re-parse it; the
        round trip is exact, and `feature_table_reload` reads the folder)."""
        self.write_table(era)
        return self.table(era)
