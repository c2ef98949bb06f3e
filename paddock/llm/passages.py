"""Passages that repeat across documents, also where a few words differ.

Runs of five words that two documents share are seeds.  Seeds in the same order
in both documents form chains; what lies between them costs, so that chains end
where the texts part.  Aligning the texts along a chain gives the passage and
how much of it agrees.

A seed leads to the first document that has it and to the last one before its
own, which need not be the one that has the whole passage.  So runs of 50 equal
words are also looked up as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import few_rows, stored, table

SEED_WORDS = 5
#: Of so many neighbouring seeds the one with the smallest hash is kept: equal runs of 16 words always share one.
WINDOW = 12
REACH = SEED_WORDS + WINDOW - 1
#: Seeds with a smaller hash are kept whatever lies around them, so that changed words nearby don't matter: one in four.
ALWAYS_KEPT = np.uint64(1 << 62)
MIN_WORDS = 50
MIN_AGREEMENT = 0.8
#: Every run of `MIN_WORDS` words keeps one of its runs of so many words, by which documents that may share it are found.
PROBE_WORDS = MIN_WORDS // 2
#: Cost of each word that a chain skips, in either text.
GAP_COST = 0.25
#: Chains over so many words are aligned before the others.
LONG_CHAIN = 18
#: Chains that may ask for words of one copy of a text; texts with more are copied, so that several tasks share the work.
CHAINS_PER_COPY = 20_000
#: Differing words that an alignment may step over at once, and equal words it needs behind them.
MOST_SKIPPED, AGREE_AFTER = 12, 3

#: Texts are hashed together up to about so many words.
WORDS_AT_ONCE = 1 << 16

LINKS = "id long, first_id long, pos long, first_pos long"

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_hashes(words: list[bytes], length: int) -> np.ndarray:
    """A hash of each word, for runs of `length` words."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(length)), np.uint64, len(words))


def run_hashes(runs: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` words from those of the words: runs grow by doubling, and two that overlap make up the full length."""
    if len(runs) < length:
        return np.empty(0, np.uint64)
    size = 1
    while size < length:
        step = min(size, length - size)
        runs = runs[:-step] * np.uint64(0x9E3779B97F4A7C15) + runs[step:]
        runs ^= runs >> np.uint64(32)
        runs *= np.uint64(0xBF58476D1CE4E5B9)
        runs ^= runs >> np.uint64(29)
        size += step
    return runs


def smallest_in_windows(runs: np.ndarray, size: int) -> np.ndarray:
    """Place of the smallest value (the leftmost, if equal) of each window; it never decreases."""
    place, width = np.arange(len(runs)), 1
    while width < size:  # windows grow by doubling, and two that overlap make up the full size
        step = min(width, size - width)
        place = np.where(runs[:-step] <= runs[step:], place[:-step], place[step:])
        runs = np.minimum(runs[:-step], runs[step:])
        width += step
    return place


def _chosen(words: np.ndarray, ends: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the runs of several texts in a row, whose words end at `ends`, and the places of the smallest of each window.

    With them come the text of each word and the number of words left in it.  A text with runs for less than a window is one window."""
    sizes = np.diff(ends, prepend=0)
    text = np.repeat(np.arange(len(ends)), sizes)
    left = ends[text] - np.arange(len(text))
    runs = run_hashes(words, length)
    reach = length + window - 1
    place = smallest_in_windows(runs, window)[left[:len(words) - reach + 1] >= reach] if len(words) >= reach else np.empty(0, np.int64)
    place = place[np.append(True, place[1:] != place[:-1])[:len(place)]]
    short = np.flatnonzero((sizes >= length) & (sizes < reach))
    if len(short):
        begin = ends[short] - sizes[short]
        more = [a + int(runs[a:b].argmin()) for a, b in zip(begin.tolist(), (ends[short] - length + 1).tolist())]
        place = np.sort(np.append(place, more))
    return runs, place, text, left


def seeds(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place and hash of the seeds kept of several texts, whose hashed words follow each other up to `ends`.

    Where a text repeats itself, the same seed is kept again and again.  Of such
    a run one in each window remains, with its number in the hash, so that two
    runs match place by place."""
    runs, place, text, left = _chosen(words, ends, SEED_WORDS, WINDOW)
    new = left[:len(runs)] >= SEED_WORDS
    new[place] = False
    hashes, owner = runs[place], text[place]
    begins = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[:len(place)]
    if not begins.all():
        number = (place - place[begins][np.cumsum(begins) - 1]) // WINDOW
        remain = begins | np.append(True, np.diff(number) != 0)
        hashes = hashes + number.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        new[place[~remain]] = True
        place, hashes = place[remain], hashes[remain]
    small = np.flatnonzero((runs < ALWAYS_KEPT) & (left[:len(runs)] >= SEED_WORDS))
    small = small[np.lexsort((runs[small], text[small]))]
    changes = np.append(True, (np.diff(runs[small]) != 0) | (np.diff(text[small]) != 0))
    once = small[changes[:len(small)] & np.append(changes[1:], True)[:len(small)]]
    more = once[new[once]]
    place, hashes = np.append(place, more), np.append(hashes, runs[more])
    return text[place], place - np.append(0, ends)[text[place]], hashes.view(np.int64)


def _hashed_rows(docs: DataFrame, length: int, choose) -> DataFrame:
    """`key`, `id`, `pos` for what `choose` keeps of the texts' runs of `length` words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in few_rows(batches):
            begin, found, n = 0, [], 0
            for i, whole in enumerate(rows.column(1)):
                found.append(word_hashes(words_of(whole.as_py()), length))
                n += len(found[-1])
                if n < WORDS_AT_ONCE and i + 1 < rows.num_rows:
                    continue
                text, place, hashes = choose(np.concatenate(found), np.cumsum([len(words) for words in found]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes), rows.column(0).take(pa.array(begin + text)), pa.array(place)], ["key", "id", "pos"])
                begin, found, n = i + 1, [], 0

    return docs.select("id", "text").mapInArrow(run, "key long, id long, pos long")


def _finished(df: DataFrame, label: str) -> DataFrame:
    """A stored copy of `df`; Spark removes what was shuffled for it as soon as it is written."""
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting, None)
    conf.set(setting, "true")
    try:
        return stored(df, label)
    finally:
        conf.unset(setting) if before is None else conf.set(setting, before)


def _by_key(rows: DataFrame) -> DataFrame:
    """Rows with the same key one after the other, in order of document and place.

    A document has a key few times at most, so the commonest key holds a small part of all rows,
    and whoever reads them needs to remember no more than one document's."""
    return rows.repartition("key").sortWithinPartitions("key", "id", "pos")


def _linked(batches: Iterator[pa.RecordBatch], before_too: bool) -> Iterator[pa.RecordBatch]:
    """Links from each row to its key's first row, and to the last row of the document before its own."""
    kept = np.empty((3, 0), np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.concatenate([kept, [c.to_numpy() for c in batch.columns]], axis=1)
        key, doc, pos = rows
        at = np.arange(len(key))
        new_key = np.append(True, key[1:] != key[:-1])
        new_doc = new_key | np.append(True, doc[1:] != doc[:-1])
        first = np.maximum.accumulate(np.where(new_key, at, 0))
        before = np.maximum(np.maximum.accumulate(np.where(new_doc, at, 0)) - 1, first)
        later = np.flatnonzero((doc != doc[first]) & (at >= kept.shape[1]))
        more = later[doc[before[later]] != doc[first[later]]] if before_too else later[:0]
        rows_from, rows_to = np.append(later, more), np.append(first[later], before[more])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (doc[rows_from], doc[rows_to], pos[rows_from], pos[rows_to])],
                                         ["id", "first_id", "pos", "first_pos"])
        kept = rows[:, sorted({int(first[-1]), int(before[-1]), len(key) - 1})]


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Document and place of the rows whose key at least two documents have."""
    held, told = np.empty((3, 0), np.int64), 0
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.concatenate([held, [c.to_numpy() for c in batch.columns]], axis=1)
        key, doc, pos = rows
        new_key = np.append(True, key[1:] != key[:-1])
        group, first = np.cumsum(new_key) - 1, np.flatnonzero(new_key)
        shared = np.zeros(len(first), bool)
        shared[group[doc != doc[first[group]]]] = True
        out = shared[group]
        out[:told] = False
        yield pa.RecordBatch.from_arrays([pa.array(doc[out]), pa.array(pos[out])], ["id", "pos"])
        # Of a key known to be shared two documents' rows tell so; of another every row may still be asked for.
        held, told = (rows[:, [first[-1], -1]], 2) if shared[-1] else (rows[:, first[-1]:], 0)


def chain(segments: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Best chains of segments (start, end, other start, other end), sorted by start.

    A segment extends the best chain that ends before it in both texts.  As gaps
    cost in proportion to their length, that is the largest value of score plus
    cost of the place where a chain ends, which a Fenwick tree over the other
    text's ends holds.  Each segment belongs to one chain."""
    ends = sorted({s[3] for s in segments})
    rank = {e: i + 1 for i, e in enumerate(ends)}
    tree = [(0.0, -1)] * (len(ends) + 1)
    waiting = sorted(range(len(segments)), key=lambda i: segments[i][1])
    scores, previous, done = [0.0] * len(segments), [-1] * len(segments), 0
    for i, (a, b, c, d) in enumerate(segments):
        while done < len(waiting) and segments[waiting[done]][1] <= a and waiting[done] < i:
            j = waiting[done]
            done += 1
            value = (scores[j] + GAP_COST * (segments[j][1] + segments[j][3]), j)
            at = rank[segments[j][3]]
            while at < len(tree):
                tree[at] = max(tree[at], value)
                at += at & -at
        at, best = int(np.searchsorted(ends, c, "right")), (0.0, -1)
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (a + c)
        scores[i] = b - a + SEED_WORDS
        if best[1] >= 0 and gain > 0:
            scores[i] += gain
            previous[i] = best[1]
    found, used = [], [False] * len(segments)
    for i in sorted(range(len(segments)), key=lambda i: -scores[i]):
        if not used[i]:
            first = i
            while True:
                used[first] = True
                if previous[first] < 0 or used[previous[first]]:
                    break
                first = previous[first]
            found.append((segments[first][0], segments[i][1], segments[first][2], segments[i][3]))
    return found


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of matches that are sorted by document, other document and place."""
    def work(rows: pa.Table) -> pa.RecordBatch:
        doc, first, pos, other = (c.to_numpy() for c in rows.columns)
        new = np.ones(len(doc), bool)
        pair = (doc[1:] != doc[:-1]) | (first[1:] != first[:-1])
        new[1:] = pair | (other[1:] - pos[1:] != other[:-1] - pos[:-1]) | (pos[1:] - pos[:-1] > REACH)
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(doc)) - 1
        segments = np.stack([pos[begin], pos[end], other[begin], other[end]], axis=1)
        owner = np.concatenate([[0], np.cumsum(pair)])[begin] if len(doc) else begin
        edges = np.append(np.flatnonzero(np.diff(owner, prepend=-1)), len(owner))
        out = []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            chains = [segments[a]] if b - a == 1 else chain([tuple(s) for s in segments[a:b].tolist()])
            out.extend((doc[begin[a]], first[begin[a]], *c) for c in chains)
        columns = np.array(out, np.int64).reshape(-1, 6).T
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "first_id", "a", "b", "c", "d"])

    kept: list[pa.RecordBatch] = []
    for batch in batches:
        ids = batch.column(0).to_numpy()
        if not len(ids):
            continue
        last = int(np.searchsorted(ids, ids[-1]))  # rows of the last document may go on in the next batch
        if last or kept and kept[-1].column(0)[0] != batch.column(0)[0]:
            yield work(pa.Table.from_batches([*kept, batch.slice(0, last)]))
            kept = []
        kept.append(batch.slice(last))
    if kept:
        yield work(pa.Table.from_batches(kept))


def _equal_run(x: list, i: int, y: list, j: int) -> int:
    """How many words from x[i] and y[j] on are equal."""
    n, step, most = 0, 16, min(len(x) - i, len(y) - j)
    while n < most:
        m = min(step, most - n)
        if x[i + n:i + n + m] == y[j + n:j + n + m]:
            n, step = n + m, step * 2
        elif m == 1:
            break
        else:
            step = max(1, m // 4)
    return n


def _next_equal(x: list, i: int, y: list, j: int) -> tuple[int, int] | None:
    """How many words to step over from x[i] and y[j] to the nearest place where both go on equally, if one is near."""
    x, y = x[i:i + MOST_SKIPPED + AGREE_AFTER], y[j:j + MOST_SKIPPED + AGREE_AFTER]
    if set(x).isdisjoint(y):
        return None
    runs_x, runs_y = (list(zip(*(words[k:] for k in range(AGREE_AFTER)))) for words in (x, y))
    shared = set(runs_x).intersection(runs_y)
    if not shared:
        return None
    steps = [(p + q, abs(p - q), p, q) for p, run in enumerate(runs_x) if run in shared for q, other in enumerate(runs_y) if run == other]
    return min(steps)[2:]


def extend(x: list, y: list) -> tuple[tuple[int, int, int], list[tuple[int, int, int]]]:
    """Words of x and y, from their starts, that belong together, and how many of them agree.

    With it come the other places near the start where the stretch could end.

    At a difference the nearest place where both go on equally is sought.  The
    stretch ends where agreeing words best outweigh the differing ones."""
    i = j = agree = 0
    edits, best, result, ends = 0, 0.0, (0, 0, 0), [(0, 0, 0)]
    price = MIN_AGREEMENT / (1 - MIN_AGREEMENT)
    while True:
        n = _equal_run(x, i, y, j)
        i, j, agree = i + n, j + n, agree + n
        if agree - price * edits > best:
            best, result = agree - price * edits, (i, j, agree)
        if i <= 2 * MIN_WORDS:
            ends.append((i, j, agree))
        if i >= len(x) or j >= len(y):
            return result, ends
        hit = _next_equal(x, i, y, j)
        if hit is None:
            return result, ends
        i, j, edits = i + hit[0], j + hit[1], edits + max(hit)


def align(x: list, y: list, at_x: int, at_y: int) -> tuple[int, int, int, int, float]:
    """The passage around x[at_x] and y[at_y]: its bounds in both, and the share of words that agree.

    Where the best ends leave it too short, the widest ones at which enough words agree are taken."""
    (right, rights), (left, lefts) = extend(x[at_x:], y[at_y:]), extend(x[:at_x][::-1], y[:at_y][::-1])
    if left[0] + right[0] < MIN_WORDS <= lefts[-1][0] + rights[-1][0]:
        wide = [(p[0] + q[0], p, q) for p in lefts for q in rights
                if p[0] + q[0] >= MIN_WORDS and p[2] + q[2] >= MIN_AGREEMENT * max(p[0] + q[0], p[1] + q[1])]
        _, left, right = max(wide, default=(0, left, right))
    a, b, c, d = at_x - left[0], at_x + right[0], at_y - left[1], at_y + right[1]
    return a, b, c, d, (left[2] + right[2]) / max(b - a, d - c, 1)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words around each end of a chain.  Each text comes once, before the chains that ask for its words."""
    owner, text, words = None, None, None
    for batch in few_rows(batches):
        asked, parts = [], []
        texts = batch.column("text")
        for i, (doc, side, a, b) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("text_id", "side", "low", "high")))):
            if side < 0:
                if doc != owner:
                    owner, text, words = doc, texts[i], None
                continue
            if words is None:
                words = words_of(text.as_py())
            asked.append(i)
            parts.append(b" ".join(words[max(0, a - MIN_WORDS):b + REACH + MIN_WORDS]))
        rows = batch.select(["id", "first_id", "a", "c", "side"]).take(pa.array(asked, pa.int64()))
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(parts, pa.binary())], [*rows.schema.names, "part"])


def _parts(texts: DataFrame, asked: DataFrame) -> DataFrame:
    """The words that each row of `asked` wants of the text `text_id`.

    Texts and requests meet in order rather than in a join, so that no text is repeated for each of its chains."""
    copies = stored(asked.groupBy("text_id").agg(F.ceil(F.count("*") / CHAINS_PER_COPY).cast("int").alias("copies"))
                    .where("copies > 1"), "busy-texts")
    n = F.coalesce("copies", F.lit(1))
    wanted = asked.join(copies, "text_id", "left").withColumn("copy", F.pmod(F.xxhash64("id"), n).cast("int")).drop("copies")
    given = (texts.withColumnRenamed("id", "text_id").join(copies, "text_id", "left")
             .select("text_id", "text", F.lit(-1).alias("side"), F.explode(F.sequence(F.lit(0), n - 1)).alias("copy")))
    return (wanted.unionByName(given, allowMissingColumns=True).repartition("text_id", "copy")
            .sortWithinPartitions("text_id", "side", "text")
            .mapInArrow(_cut_out, "id long, first_id long, a long, c long, side int, part binary"))


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align the two sides of each chain, which follow each other."""
    names = ["id", "start", "end", "first_id", "first_start", "first_end", "agreement"]
    half = None
    for batch in batches:
        out = []
        for doc, first, a, c, side, part in zip(*(col.to_pylist() for col in batch.columns)):
            if half is None or half[0] != (doc, first, a, c) or side == 0:
                half = ((doc, first, a, c), part.split())
                continue
            from_x, from_y = max(0, a - MIN_WORDS), max(0, c - MIN_WORDS)
            p, q, r, s, agreement = align(half[1], part.split(), a - from_x, c - from_y)
            if q - p >= MIN_WORDS and agreement >= MIN_AGREEMENT:
                out.append((doc, from_x + p, from_x + q, first, from_y + r, from_y + s, agreement))
        columns = list(zip(*out)) or [()] * 7
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.float64())], names)


def _passages(texts: DataFrame, chains: DataFrame) -> DataFrame:
    """The passages that the given chains lead to."""
    sides = F.array(F.struct(F.lit(0).alias("side"), F.col("id").alias("text_id"), F.col("a").alias("low"), F.col("b").alias("high")),
                    F.struct(F.lit(1).alias("side"), F.col("first_id").alias("text_id"), F.col("c").alias("low"), F.col("d").alias("high")))
    asked = chains.select("id", "first_id", "a", "c", F.explode(sides).alias("s")).select("id", "first_id", "a", "c", "s.*")
    key = ["id", "first_id", "a", "c"]
    return _parts(texts, asked).repartition(*key).sortWithinPartitions(*key, "side").mapInArrow(
        _aligned, "id long, start long, end long, first_id long, first_start long, first_end long, agreement double")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id`, `start`, `end`, `first_id`, `first_start`, `first_end`, `agreement`.

    A row says that words `start` to `end` (exclusive) of a document repeat
    those of an earlier document: at least 50 words, of which at least 80 %
    agree.  Every word of an equal run of 50 words lies in such a passage.  Words are separated by ASCII
    white space and compared without regard to the case of A-Z.  Linking
    each seed to two earlier documents and each run to one keeps the number of
    rows linear for any number of copies.  A document's repeats of itself are not reported.

    Ids must be whole numbers; rows with a null id or text take no part, and of
    rows with the same id one.  An empty table gives an empty result."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(
        "id IS NOT NULL AND text IS NOT NULL")
    matches = _by_key(_hashed_rows(texts, SEED_WORDS, seeds)).mapInArrow(lambda rows: _linked(rows, True), LINKS)
    chains = _finished(matches.repartition("id").sortWithinPartitions("id", "first_id", "pos", "first_pos").mapInArrow(
        _chained, "id long, first_id long, a long, b long, c long, d long"), "chains")

    # Long chains first: what lies in their passages need not be looked up again for each seed that other documents share.
    long = F.col("b") - F.col("a") >= LONG_CHAIN
    near = _finished(_passages(texts, chains.where(long)), "long-chains")
    known = near.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("known"))
    inside = F.exists("known", lambda s: (s["start"] <= F.col("a")) & (s["end"] >= F.col("b") + SEED_WORDS))
    rest = _finished(chains.where(~long).join(known, "id", "left").where(~F.coalesce(inside, F.lit(False))).drop("known"), "short-chains")
    near = near.union(_finished(_passages(texts, rest), "short-passages"))
    # Equal passages that lie in another one of the document say nothing new.
    order = ["start", F.desc("end"), "equal", "first_id", "first_start", "first_end"]
    before = Window.partitionBy("id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # Several chains may lead to one passage.
    same = Window.partitionBy("id", "first_id").orderBy(*order[:2], *order[4:]).rowsBetween(Window.unboundedPreceding, -1)
    near = near.withColumn("reached", F.max("end").over(same)).where("reached IS NULL OR reached < end").drop("reached")
    equal = _finished(equal_passages(texts), "equal-passages")
    return (near.withColumn("equal", F.lit(False)).union(equal.withColumn("equal", F.lit(True)))
            .withColumn("reached", F.max("end").over(before)).where("NOT equal OR reached IS NULL OR reached < end").drop("equal", "reached"))


def probes(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place and hash of the shorter runs by which equal runs of `MIN_WORDS` words find each other."""
    runs, place, text, _ = _chosen(words, ends, PROBE_WORDS, MIN_WORDS - PROBE_WORDS + 1)
    place = place[np.diff(ends, prepend=0)[text[place]] >= MIN_WORDS]
    return text[place], place - np.append(0, ends)[text[place]], runs[place].view(np.int64)


def whole_runs(words: list[bytes], at: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs of `MIN_WORDS` words around the probes at the given places."""
    runs = run_hashes(word_hashes(words, MIN_WORDS), MIN_WORDS)
    near = np.zeros(len(runs), bool)
    for p in at:
        near[max(0, p - MIN_WORDS + PROBE_WORDS):p + 1] = True
    place = np.flatnonzero(near)
    return place.astype(np.int32), runs[place].view(np.int64)


def _run_rows(docs: DataFrame, find) -> DataFrame:
    """`key`, `id`, `pos` for what `find` gives for the words of each text and its further columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in few_rows(batches, 100):
            if rows.num_rows:
                texts, *more = (c.to_pylist() for c in rows.columns[1:])
                place, hashes = zip(*map(find, map(words_of, texts), *more))
                take = np.repeat(np.arange(rows.num_rows), [len(p) for p in place])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(hashes)), rows.column(0).take(pa.array(take)), pa.array(np.concatenate(place).astype(np.int64))],
                    ["key", "id", "pos"])

    return docs.mapInArrow(run, "key long, id long, pos long")


def covering(spans: list[tuple]) -> list[tuple]:
    """Of spans (start, end, ...) sorted by start, as few as cover the same words."""
    kept: list[tuple] = []
    for span in spans:
        if kept and span[1] <= kept[-1][1]:
            continue
        if len(kept) > 1 and span[0] <= kept[-2][1] or kept and span[0] == kept[-1][0]:
            kept.pop()
        kept.append(span)
    return kept


def _joined_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages of equal words from matches of whole runs, which are sorted by document and place."""
    names = ["id", "start", "end", "first_id", "first_start", "first_end", "agreement"]

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 6
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array([1.0] * len(found), pa.float64())], names)

    doc, spans = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        out = []
        matches = np.stack([c.to_numpy() for c in batch.columns])
        # Matches that go on by one word in both texts are one passage.
        begin = np.flatnonzero(np.append(True, (np.diff(matches) != [[0], [0], [1], [1]]).any(axis=0)))
        end = np.append(begin[1:], batch.num_rows) - 1
        for i, first, a, c, b, d in zip(*matches[:, begin].tolist(), *(matches[2:, end] + MIN_WORDS).tolist()):
            if i != doc:
                out.extend((doc, *s) for s in covering(spans))
                doc, spans = i, []
            if spans and (last := spans[-1])[2] == first and last[1] + 1 == a + MIN_WORDS and last[4] + 1 == c + MIN_WORDS:
                spans[-1] = (last[0], b, first, last[3], d)
            else:
                spans.append((a, b, first, c, d))
        yield rows(out)
    yield rows([(doc, *s) for s in covering(spans)])


def equal_passages(texts: DataFrame) -> DataFrame:
    """Passages that cover every run of `MIN_WORDS` words which an earlier document has too.

    Each run is linked to the first document that has it.  Only runs around a
    probe that two documents share are looked up, which leaves out none that
    repeats."""
    places = _by_key(_hashed_rows(texts, PROBE_WORDS, probes)).mapInArrow(_shared, "id long, pos long").groupBy("id").agg(F.collect_list("pos").alias("at"))
    runs = _run_rows(texts.join(_finished(places, "probes"), "id").select("id", "text", "at"), whole_runs)
    matches = _by_key(runs).mapInArrow(lambda rows: _linked(rows, False), LINKS)
    return matches.repartition("id").sortWithinPartitions("id", "pos", "first_id", "first_pos").mapInArrow(
        _joined_runs, "id long, start long, end long, first_id long, first_start long, first_end long, agreement double")


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """`text` without the given stretches of words."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for a, b in sorted(spans):
        a, b = max(a, at), min(b, len(places))
        if a < b:
            kept.append(text[places[at][0] if at else 0:places[a][0]])
            at = b
    return "".join(kept) + (text[places[at][0]:] if at < len(places) else "")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with each repeated passage left only in the first document that has it.

    Documents of which no word is left are dropped; others keep their columns."""
    new = "_" * max(map(len, docs.columns))  # longer with any ending than every name that is taken
    spans = (repeated_passages(docs, id_col, text_col).groupBy(F.col("id").alias(f"{new}id"))
             .agg(F.collect_set(F.struct("start", "end")).alias(f"{new}spans")))

    @F.udf("string", useArrow=True)
    def cut(text, found):
        return text if text is None or found is None else _without(text, [(s["start"], s["end"]) for s in found])

    # Rows are chosen by the new text; without this Spark would cut each text once for that and once more for the result.
    cut = cut.asNondeterministic()
    joined = docs.join(spans, docs[id_col].cast("long") == spans[f"{new}id"], "left")
    same = F.col(f"{new}spans").isNull()
    shorter = joined.withColumn(f"{new}text", F.when(same, F.col(text_col)).otherwise(cut(F.col(text_col), F.col(f"{new}spans"))))
    return (shorter.where(same | F.col(f"{new}text").rlike(r"[^\x20\x09-\x0D]"))
            .select(*(F.col(f"{new}text").alias(c) if c == text_col else F.col(c) for c in docs.columns)))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of a document that an earlier document has too."""
    return repeated_passages(table(spark, root, "documents")).withColumnsRenamed({"id": "doc_id", "first_id": "first_doc_id"})
