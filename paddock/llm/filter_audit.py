"""How document filters overlap, and what each costs in every order.

A filter removes what it fails and no earlier filter has removed, so its effect
depends on the order.  Documents with the same failures behave alike: they are
counted once per part and set of failed filters.  From those few counts, a walk
over all sets of active filters that switches one filter at a time gives the
survivors of each set, and the difference of two sets is what a step removes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import few_rows, stored, table

#: The text filters: few words, few different words, many capitals, symbols, repeats of an earlier text.
TEXT_FILTERS = "ABCDE"
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"


def text_failures(text: str | None) -> int:
    """Bits of the first four text filters that a text fails."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()  # bytes are split at ASCII white space only
    return ((len(words) < 200) | (2 * len(set(words)) < len(words)) << 1
            | (100 * (len(data) - len(data.translate(None, CAPITALS))) > 3 * len(text or "")) << 2
            | (len(data.translate(None, SYMBOLS)) < len(data)) << 3)


def document_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """`id`, `part`, `failures` (bits in the order of `TEXT_FILTERS`) for each row of `docs`.

    A null text is empty, a null part is the empty string.  A text repeats an
    earlier one if a smaller id has it too; rows without an id come after all
    others, and rows with the same id are no repeats of each other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            texts = batch.column(2).to_pylist()
            digests = [hashlib.blake2b((t or "").encode("utf-8", "surrogatepass"), digest_size=16).digest() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(text_failures, texts), pa.int32()), pa.array(digests, pa.binary())],
                ["id", "part", "failures", "digest"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = stored(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                              F.col(text_col).alias("text"))
                  .mapInArrow(run, f"id {kind}, part string, failures int, digest binary"), "failures")
    # The id is part of the key, so the rows of a very common text spread over many tasks.
    first = rows.groupBy("digest").agg(F.min("id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    return (rows.join(first, (F.col("digest") == F.col("first_digest")) & F.col("id").eqNullSafe(F.col("first_id")), "left")
            .select("id", "part", F.col("failures").bitwiseOR(
                F.when(F.col("first_digest").isNull(), 16).otherwise(0)).alias("failures")))


def survivors(failures: Sequence[int], counts: np.ndarray, filters: int) -> np.ndarray:
    """For each set of active filters, the sums of `counts` over the cells that fail none of them.

    A cell is a set of failed filters with its row of counts.  The sets are visited in Gray code order."""
    failures = np.asarray(failures, np.int64)
    failed_active = np.zeros(len(failures), np.int64)
    running, active = counts.sum(0), 0
    states = np.zeros((1 << filters, counts.shape[1]), np.int64)
    states[0] = running
    for step in range(1, 1 << filters):
        switched = step & -step
        active ^= switched
        hit = (failures & switched) > 0
        if active & switched:
            running = running - counts[hit & (failed_active == 0)].sum(0)
            failed_active += hit
        else:
            failed_active -= hit
            running = running + counts[hit & (failed_active == 0)].sum(0)
        states[active] = running
    return states


def filter_orders(rows: DataFrame, filters: str, lost: dict[str, Column]) -> DataFrame:
    """Effects of every step of every order of `filters` in each part.

    `rows` has `part` and `failures`; `lost` names conditions whose rows are
    counted among those a step removes.  Returns `part`, `filter_order`,
    `step`, `kept`, `removed`, `redundant` (fail this filter, but were removed
    before), `unique_fails` (fail this filter only), a column per condition,
    and `shapley` (removed by this filter, summed over all orders)."""
    names = ["n", *lost]
    cells = rows.groupBy("part", "failures").agg(F.count("*").alias("n"), *(F.count_if(c).alias(k) for k, c in lost.items()))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failures", *names)).alias("cells"))
    columns = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]
    orders = list(permutations(range(len(filters))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                failures = [c["failures"] for c in row["cells"]]
                counts = np.array([[c[k] for k in names] for c in row["cells"]], np.int64)
                states = survivors(failures, counts, len(filters))
                unique = {f: sum(n for n, b in zip(counts[:, 0], failures) if b == 1 << f) for f in range(len(filters))}
                out, shapley = [], dict.fromkeys(range(len(filters)), 0)
                for order in orders:
                    before = 0
                    for step, f in enumerate(order, 1):
                        after = before | 1 << f
                        removed = states[before] - states[after]
                        fails = states[0][0] - states[1 << f][0]
                        shapley[f] += removed[0]
                        out.append((order, step, f, states[after][0], removed[0], fails - removed[0], unique[f], *removed[1:]))
                        before = after
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(out)), pa.array(["".join(filters[f] for f in o[0]) for o in out]),
                     pa.array([o[1] for o in out], pa.int32()),
                     *(pa.array([int(v) for v in c], pa.int64()) for c in zip(*(o[3:] for o in out))),
                     pa.array([int(shapley[o[2]]) for o in out], pa.int64())],
                    ["part", "filter_order", "step", *columns])

    return parts.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns))


def audited_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The text filters in every order, with the good and toxic documents that each step loses.

    Documents without labels count as neither; where an id has several labels,
    one is enough.  Repeated rows count as often as they occur; an empty table
    gives an empty result."""
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return filter_orders(document_failures(docs).join(marks, "id", "left"), TEXT_FILTERS,
                         {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """All orders of the text filters over all documents, by language."""
    return audited_filters(table(spark, root, "documents"), table(spark, root, "labels"))


# The same result in DuckDB SQL over the views documents and labels.
DOCUMENT_FILTER_AUDIT_SQL = r"""
WITH d AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS t FROM documents),
w AS (SELECT *, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS words FROM d),
l AS (SELECT doc_id, max(quality) = 1 AS good, max(toxic) = 1 AS toxic FROM labels GROUP BY ALL),
f AS (SELECT part, coalesce(good, false) AS good, coalesce(toxic, false) AS toxic,
             concat(CASE WHEN len(words) < 200 THEN 'A' END,
                    CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
                    CASE WHEN 100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 3 * length(t) THEN 'C' END,
                    CASE WHEN regexp_matches(t, '[#$%&*|]') THEN 'D' END,
                    CASE WHEN w.doc_id > min(w.doc_id) OVER (PARTITION BY t) THEN 'E' END) AS fails
      FROM w LEFT JOIN l ON w.doc_id = l.doc_id),
c AS (SELECT part, fails, count(*) AS n, count_if(good) AS good, count_if(toxic) AS toxic FROM f GROUP BY ALL),
x AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
o AS (SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order FROM x a, x b, x c, x d, x e
      WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
s AS (SELECT filter_order, step, substr(filter_order, step, 1) AS letter, substr(filter_order, 1, step - 1) AS earlier
      FROM o, unnest([1, 2, 3, 4, 5]) AS u(step)),
r AS (SELECT part, filter_order, step, letter, n, good, toxic, fails, contains(fails, letter) AS failing,
             earlier <> '' AND regexp_matches(fails, '[' || earlier || '0]') AS gone FROM c, s),
g AS (SELECT part, filter_order, step, letter,
             coalesce(sum(n) FILTER (WHERE NOT gone AND NOT failing), 0) AS kept,
             coalesce(sum(n) FILTER (WHERE NOT gone AND failing), 0) AS removed,
             coalesce(sum(n) FILTER (WHERE gone AND failing), 0) AS redundant,
             coalesce(sum(n) FILTER (WHERE fails = letter), 0) AS unique_fails,
             coalesce(sum(good) FILTER (WHERE NOT gone AND failing), 0) AS good_lost,
             coalesce(sum(toxic) FILTER (WHERE NOT gone AND failing), 0) AS toxic_lost
      FROM r GROUP BY ALL)
SELECT part, filter_order, CAST(step AS INT) AS step, CAST(kept AS BIGINT) AS kept, CAST(removed AS BIGINT) AS removed,
       CAST(redundant AS BIGINT) AS redundant, CAST(unique_fails AS BIGINT) AS unique_fails,
       CAST(good_lost AS BIGINT) AS good_lost, CAST(toxic_lost AS BIGINT) AS toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley
FROM g"""
