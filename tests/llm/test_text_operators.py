"""The text operators on small tables made up here, odd rows included."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm import (neighbours, packing, passages, piece_codec, quality_model, quality_rules, simhash, token_files,
                         url_filters)
from paddock.llm.components import connected_components
from paddock.llm.prefix_code import STEP, Decoder, Encoder, code_lengths
from paddock.llm.separator_scan import document_lengths
from paddock.llm.word_ids import WordIds, tokenizer_file, word_ids

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, seed long, __id long, id long, n int"


def prose(seed: int, words: int) -> str:
    """Invented words, different for each seed."""
    rng = np.random.default_rng(seed)
    parts = np.array(["ba", "lo", "ti", "gu", "ne", "sor", "vik", "ma"])
    return " ".join("".join(rng.choice(parts, 3)) for _ in range(words))


LONG = prose(1, 30_000)
COPY = prose(2, 120)
NEAR = COPY.replace(COPY.split()[60], "changed", 1)
ODD_TEXTS = [None, "", " ", "\n\n", "one", "two words", "a  b   c ", " \n x \n \n y", "É́ ▁ß 漢字 😀 a\x00b <|endoftext|> </s>",
             "same " * 300, COPY, COPY, NEAR, LONG, prose(3, 80), "Don't stop,\tnow.\r\nNext line."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, 0, "k", 1, 2, 3, 4) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[10], (None, COPY, "en", "s1", 0, None, None, None, None, None), (None, None, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def ids_of(file: str, text: str | None, end: int) -> list[int]:
    tokenizer = Tokenizer.from_str(tokenizer_file(file))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_components_equal_union_find(spark):
    rng = np.random.default_rng(0)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (200, 2))] + [(i, i + 1) for i in range(400, 460)] + [
        (500, x) for x in range(501, 540)] + [(None, 3), (7, 7)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: root(x) for x in parent}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("limit", [64, 3])
@pytest.mark.parametrize("bits", [0, 1, 2])
def test_fingerprint_links_connect_all_near_prints(spark, monkeypatch, limit, bits):
    monkeypatch.setattr(simhash, "PAIRWISE_LIMIT", limit)
    rng = np.random.default_rng(1)
    base = rng.integers(-(1 << 62), 1 << 62, 6)
    prints = sorted({int(b) ^ simhash._signed(sum(1 << int(i) for i in set(rng.integers(0, 64, rng.integers(0, 5)))))
                     for b in base for _ in range(40)})
    found = connected_components(simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), bits))
    group = {p: p for p in prints} | {r.node: r.component for r in found.collect()}
    near = defaultdict(set)
    for a in prints:
        for b in prints:
            if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= bits:
                near[a].add(b)
    for a in prints:
        reached, todo = {a}, [a]
        while todo:
            new = near[todo.pop()] - reached
            reached |= new
            todo.extend(new)
        assert group[a] == min(reached)


def test_near_duplicates(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    by_id = {r.id: r for r in rows}
    assert by_id[0].fingerprint == by_id[2].fingerprint == 0 and by_id[3].component_id == 0
    assert by_id[11].component_id == 10 and by_id[None].component_id in (0, 10)
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 11 not in ids and None not in ids and ids.count(10) == 2 and {0, 13, 14} <= set(ids)
    assert simhash.near_duplicates(empty).count() == 0 == simhash.one_of_each_group(empty).count()


def test_quality_rules_remove_site_text(spark, docs, empty):
    assert quality_rules.judge_documents(docs).count() == docs.count()
    assert quality_rules.passing_documents(empty).count() == 0
    menu = "Home of all things and more things to read on this site with many lines of menu text " * 5
    site = [(i, f"{menu}\n{prose(100 + i, 20)}", "a") for i in range(30)]
    copies = [(100 + i, prose(7, 90) + "\n" + prose(8, 90) + f"\n{prose(200 + i, 4)}", "a") for i in range(30)]
    other = [(200, f"{menu}\n{prose(300, 20)}", "b"), (201, f"{menu}\n{prose(301, 300)}", "a")]
    df = spark.createDataFrame([(i, t.replace("things", "things", 1), s) for i, t, s in site + copies + other], "doc_id long, text string, source string")
    verdict = {r.id: r for r in quality_rules.judge_documents(df).collect()}
    assert not any(verdict[i].kept for i in range(30))
    assert all(verdict[i].n_words_left == 20 for i in range(30))
    assert all(verdict[100 + i].n_words_left == verdict[100 + i].n_words for i in range(30))
    assert verdict[201].n_words_left == 300


def test_pages_of_little_but_site_text_are_rejected(spark):
    menu, clean = prose(1200, 1000), [prose(1201 + i, 60) for i in range(5)]
    rows = [(i, f"{menu}\n{prose(1300 + i, 20)}", "menu") for i in range(60)]
    for i in range(400):
        words = [line.split() for line in clean]
        for k in range(i % 5):
            words[k % 2][(7 * i + k) % 60] = f"changed{i}x{k}"
        rows.append((1000 + i, "\n".join(map(" ".join, words)), "copies"))
    verdict = {r.id: r.kept for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(verdict[i] for i in range(60)) and all(verdict[1000 + i] for i in range(400))


def test_site_text_is_counted_in_different_documents(spark):
    menu, notice, copied = prose(400, 200), prose(401, 12), prose(402, 300)
    pages = [(i, f"{menu}\n{prose(500 + i, 50)}", "menu") for i in range(60)]
    copies = [(100 + i, f"{notice}\n{copied}", "copies") for i in range(400)]
    others = [(1000 + i, f"{notice}\n{prose(600 + i, 80)}", "copies") for i in range(20)]
    df = spark.createDataFrame(pages + copies + others, "doc_id long, text string, source string")
    left = {r.id: r.n_words_left for r in quality_rules.judge_documents(df).collect()}
    assert {left[i] for i in range(60)} == {50}
    assert left[100] == 300 and {left[1000 + i] for i in range(20)} == {80}


def test_repeated_words_by_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(200):
        words = rng.choice(list("abcd"), rng.integers(0, 30)).tolist()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + s for i, w in enumerate(windows) if windows.count(w) > 1 for s in range(3)}
        assert quality_rules.measure(" ".join(words))[4] == len(covered)


def test_quality_model_on_held_out_documents(spark, empty):
    good = [(i, prose(i, 60), "a" if i % 3 else None, "x") for i in range(300)]
    bad = [(1000 + i, prose(i, 60) + " rubbish" * (i % 3 + 1), "a", None) for i in range(300)]  # made-up poor documents
    df = spark.createDataFrame(good + bad, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i + k, k == 0) for i in range(200) for k in (0, 1000)] + [(None, True), (5, None)], "doc_id long, good boolean")
    rows = quality_model.judge_quality(df, labels).collect()
    held_out = [r for r in rows if r.id % 1000 >= 200]
    assert len(rows) == 600 and np.mean([r.kept == (r.id < 1000) for r in held_out]) > 0.95
    assert quality_model.judge_quality(empty, labels).count() == 0
    assert all(r.kept for r in quality_model.judge_quality(df, labels.limit(0)).collect())


def test_sparse_sites_lean_on_the_global_mean(spark, monkeypatch):
    rows = [(i, "x", "poor" if i < 400 else "fine", "s") for i in range(800)] + [(900, "x", "tiny", "s")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    monkeypatch.setattr(quality_model, "fit_documents", lambda *a: (np.zeros(quality_model.FEATURES), 0.0))
    real = quality_model.with_scores
    monkeypatch.setattr(quality_model, "with_scores", lambda *a: real(*a).withColumn(
        "log_odds", F.when(F.col("site") == "poor", -2.0).when(F.col("site") == "fine", 2.0).otherwise(0.0)))
    site = {r.id: r.site_score for r in quality_model.judge_quality(df, df.limit(0).selectExpr("doc_id", "true AS good")).collect()}
    assert site[0] < 0.2 and site[500] > 0.8 and abs(site[900] - 0.5) < 0.05


def test_word_cache_equals_tokenizer():
    texts = [t for t in ODD_TEXTS if t] + ["a \n b", "end.\n\nStart", "x\n y", "İstanbul ΟΔΟΣ", "it's 12,5% Größe, été.\nOk",
                                             "a <|endoftext|> b", "odd.***,,x_y-z (w) [v]/u\n$$$q's 'tis", "ſtraße ªº¹ x²"]
    for file in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = word_ids(tokenizer_file(file))
        for text in texts:
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids_of(file, text, 0)[:-1], text[:40]
        end = ids_of(file, "<|endoftext|>", 0)[0]
        assert end not in np.frombuffer(word_ids(tokenizer_file(file), special_as_text=True).encode("a <|endoftext|> b"), "<u4")


def test_packing(docs, empty):
    rows = packing.packed_documents(docs, tokenizer_file("word_bpe_49k.json")).collect()
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.id].append(r)
        bins[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(ODD_TEXTS):
        ids = ids_of("word_bpe_49k.json", text, 1)
        mine = {p.piece: p for p in pieces[i]}
        assert sorted(mine) == list(range(-(-len(ids) // 4096)))
        assert all(crc(ids[p.start:p.start + p.length]) == p.ids_crc32 for p in mine.values())
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(bins) <= sum(r.length for r in rows) / 4096 + 2
    assert packing.packed_documents(empty, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_fullest_sequence_closes_first():
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 8, 4, 2)] == [(0, 10), (1, 10), (2, 10), (0, 4), (2, 2)]


def test_prefix_code():
    rng = np.random.default_rng(2)
    ids = np.minimum(rng.zipf(1.2, 5000), 3000).astype(np.uint32)
    lengths = code_lengths(np.bincount(ids), 12)
    assert lengths.max() <= 12 and np.sum(2.0 ** -lengths[lengths > 0].astype(float)) == 1
    sizes = np.array([0, 1, STEP, STEP + 1, 5000 - 2 * STEP - 2])
    at = 0
    for (bits, offsets), n in zip(Encoder(lengths).encode(ids, sizes), sizes):
        counts = np.array([min(STEP, n - STEP * i) for i in range(len(offsets))], int)
        assert Decoder(lengths).decode(bits, np.array(offsets, int), counts).tolist() == ids[at:at + n].tolist()
        at += n
    assert code_lengths(np.array([0, 5, 0])).tolist() == [0, 1, 0]
    assert code_lengths(np.array([1, 1, 2, 4, 8]), 3).max() == 3


def test_token_files(spark, docs, empty, tmp_path):
    file = tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(docs, file, f"{tmp_path}/t", range_tokens=20_000)
    rows = token_files.read_token_files(spark, f"{tmp_path}/t").orderBy("start").collect()
    ids = [r.doc_id for r in rows]
    assert ids == [None, None, *sorted([*range(len(ODD_TEXTS)), 10])]
    at = 0
    for r in rows:
        assert r.start == at
        at += r.n_tokens
        if r.doc_id is not None:
            expected = ids_of("byte_bpe_50k.json", ODD_TEXTS[r.doc_id], 2)
            assert (r.n_tokens, r.ids_crc32) == (len(expected), crc(expected))
    token_files.write_token_files(empty, file, f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_separator_scan(spark):
    rng = np.random.default_rng(4)
    files = {f"f{i}": rng.integers(0, 6, n).tolist() for i, n in enumerate((0, 1, 5, 300, 1000))} | {"one": [5] * 40, "none": [1] * 40}
    rows = [(p, np.array(i, "<u2").tobytes()) for p, i in files.items()] + [("null", None), ("cut", b"\x01\x00\x05\x00\x05"), ("byte", b"\x05")]
    df = spark.createDataFrame(rows, "path string, content binary")
    files["cut"] = [1, 5]
    expected = []
    for path, ids in files.items():
        start = number = 0
        for i, token in enumerate(ids):
            if token == 5 or i == len(ids) - 1:
                expected.append((path, number, start, i + 1 - start, token == 5))
                start, number = i + 1, number + 1
    for block in (1, 7, 1 << 20):
        assert sorted(map(tuple, document_lengths(df, 5, block_tokens=block).collect())) == sorted(expected)


def test_piece_codec(docs, empty):
    model = piece_codec.model_file("piece_bpe_32k.model")
    texts = [t for t in ODD_TEXTS if t]
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain, varied = piece_codec.PieceCodec(model, dropout=0), piece_codec.PieceCodec(model, seed=3, dropout=0.3)
    decode = lambda codec, coded: codec.decode(pa.array([None, np.frombuffer(coded, "<i4")], pa.list_(pa.int32())))
    for text in texts:
        coded = plain.encode(text)
        assert "▁" in text or np.frombuffer(coded, "<u4").tolist() == own.encode(text)
        assert decode(plain, coded) == [None, text]
        cuts = {varied.encode(text, turn) for turn in range(2)}
        assert all(decode(varied, c) == [None, text] for c in cuts)
    assert varied.encode(COPY, 0) != varied.encode(COPY, 1) != plain.encode(COPY)
    assert varied.encode(COPY) == piece_codec.PieceCodec(model, seed=3, dropout=0.3).encode(COPY)
    word = [piece_codec.SPACE, *prose(9, 30).replace(" ", "")]
    assert varied._merge(word.copy(), 11, 2) == varied._merge_long(word.copy(), 11, 2)
    coded = piece_codec.encode_texts(docs, model)
    rows = piece_codec.decode_ids(coded, model).collect()
    assert len(rows) == docs.count() and all(r.text == ODD_TEXTS[r.id] for r in rows if r.id is not None)
    assert piece_codec.decode_ids(piece_codec.encode_texts(empty, model), model).count() == 0


def test_each_occurrence_of_a_word_is_cut_anew():
    """One word in many places shows the cuts of a plain dropout loop, each about as often."""
    model, n, dropout = piece_codec.model_file("piece_bpe_32k.model"), 20_000, 0.1
    codec, own = piece_codec.PieceCodec(model, dropout=dropout), sentencepiece.SentencePieceProcessor(model_proto=model)
    random_number, expected, word = random.Random(5), Counter(), "information"
    for _ in range(n):
        parts, skipped = ["▁", *word], set()
        while left := [(codec.rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                       if a + b in codec.rank and (len("".join(parts[:i])), a, b) not in skipped]:
            _, i = min(left)
            if random_number.random() < dropout:
                skipped.add((len("".join(parts[:i])), parts[i], parts[i + 1]))
            else:
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
        expected[tuple(parts)] += 1
    pieces = own.id_to_piece(np.frombuffer(codec.encode(" ".join([word] * n), 8), "<i4").tolist())
    starts = [i for i, p in enumerate(pieces) if p[0] == "▁"] + [len(pieces)]
    found = Counter(tuple(pieces[a:b]) for a, b in zip(starts, starts[1:]))
    assert found.total() == n and len(expected) > 10
    assert all(abs(found[cut] - expected[cut]) < 6 * (found[cut] + expected[cut]) ** 0.5 + 6 for cut in found | expected)
    # Many words side by side are cut as each is by itself, odd ones too.
    words = [*prose(4, 3000).split(), "information", "a", "", "é", "▁x", " y", "\ud800z", "Ünïcode", "ba" * 40, "I", "don't", "東京"] * 2
    draws, kept = np.random.default_rng(3).integers(0, 1 << 63, len(words)).astype(np.uint64), np.arange(len(words)) % 7
    alone = [codec._cut(w, int(d), int(k)) for w, d, k in zip(words, draws, kept)]
    assert [np.frombuffer(c, "<u4").tolist() for c in codec._varied(words, draws, kept)] == alone


def test_passages(spark, docs, empty):
    quote = prose(50, 60)
    changed = " ".join("other" if i in (20, 41) else w for i, w in enumerate(quote.split()))
    texts = {1: f"{prose(51, 90)} {quote} {prose(52, 30)}", 2: f"{prose(53, 10)} {quote.upper()}", 3: f"{changed}\n{prose(54, 200)}",
             4: prose(55, 300), 5: f"{prose(56, 40)} {' '.join(quote.split()[:30])} {prose(57, 40)}"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.id: r for r in passages.repeated_passages(df).collect()}
    assert set(found) == {2, 3}
    assert (found[2].start, found[2].end, found[2].first_id, found[2].first_start, found[2].first_end) == (10, 70, 1, 90, 150)
    assert (found[3].start, found[3].end) == (0, 60) and 0.95 < found[3].agreement < 1
    left = {r.doc_id: r.text for r in passages.without_repeats(df).collect()}
    assert left == texts | {2: prose(53, 10) + " ", 3: prose(54, 200)}
    kept = passages.without_repeats(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {0, 1, 10, 13, 14, None}
    assert passages.repeated_passages(empty).count() == 0 == passages.without_repeats(empty).count()


def test_passages_of_common_lines(spark):
    lines, row = [prose(700 + i, 20) for i in range(3)], prose(710, 15)
    texts = [f"{line} {prose(720 + i, 30)}" for i, line in enumerate(lines)] + [f"{row} {prose(730, 30)}"]
    texts += [f"{prose(740 + i, 40)} {' '.join(lines)} {prose(750 + i, 40)} {' '.join([row] * 4)} {prose(760 + i, 9)}" for i in range(2)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = passages.repeated_passages(df).collect()
    assert {r.id for r in found} == {5} and {r.first_id for r in found} == {4}
    assert {w for r in found for w in range(r.start, r.end)} == {*range(40, 100), *range(140, 200)}


def test_passages_with_many_changed_words(spark):
    rng, texts = np.random.default_rng(5), {}
    for i in range(60):
        quote = prose(800 + i, 60).split()
        changed = quote.copy()
        for at in range(5, 60, 10) if i % 3 == 0 else rng.choice(60, 6 + i % 3, replace=False):
            changed[at] = "other"
        texts |= {i: f"{prose(900 + i, 70)} {' '.join(quote)}", 100 + i: f"{' '.join(changed)} {prose(1000 + i, 70)}"}
    found = passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {(r.id, r.first_id) for r in found} == {(100 + i, i) for i in range(60)}


def test_changed_passage_whose_parts_stand_in_earlier_documents(spark):
    quote = prose(1100, 60).split()
    texts = [f"{prose(1110 + i, 30)} {' '.join(quote[15 * i:15 * i + 20])} {prose(1120 + i, 30)}" for i in range(4)]
    texts += [f"{prose(1130, 40)} {' '.join(quote)}", f"{' '.join([*quote[:31], 'other', *quote[32:]])} {prose(1131, 40)}"]
    found = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.id, r.start, r.end, r.first_id, r.first_start) for r in found] == [(5, 0, 60, 4, 40)]


def test_links_of_rows_that_share_a_key():
    rng = np.random.default_rng(8)
    for size in (1, 3, 7, 100):
        rows = sorted({tuple(map(int, r)) for r in rng.integers(0, (5, 4, 6), (60, 3))})
        batches = [pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows[i:i + size])], ["key", "id", "pos"])
                   for i in range(0, len(rows), size)]
        links, shared = [], []
        for key in range(5):
            group = [r[1:] for r in rows if r[0] == key]
            shared += group if len({d for d, _ in group}) > 1 else []
            for doc, pos in group:
                ends = {group[0], max((r for r in group if r[0] < doc), default=group[0])} if doc != group[0][0] else set()
                ends = {group[0]} if {d for d, _ in ends} == {group[0][0]} else ends
                links += [(doc, d, pos, p) for d, p in ends]
        told = lambda found: sorted(r for b in found for r in zip(*(c.to_pylist() for c in b.columns)))
        assert told(passages._linked(iter(batches), True)) == sorted(links)
        assert told(passages._shared(iter(batches))) == sorted(shared)


def test_few_spans_cover_the_same_words():
    rng = np.random.default_rng(4)
    for _ in range(300):
        spans = sorted((int(a), int(a + n)) for a, n in zip(rng.integers(0, 60, 12), rng.integers(1, 20, 12)))
        kept = passages.covering(spans)
        words = lambda some: {w for a, b in some for w in range(a, b)}
        assert words(kept) == words(spans) and all(words(kept) != words(kept[:i] + kept[i + 1:]) for i in range(len(kept)))


def test_texts_that_part_are_told_with_few_comparisons():
    compared = []

    class Word(bytes):
        __hash__ = bytes.__hash__

        def __eq__(self, other):
            compared.append(other)
            return bytes.__eq__(self, other)

    x, y = ([Word(w) for w in prose(i, 70).encode().split()] for i in (900, 901))
    assert passages.extend([*y[:9], *x], y)[0] == (9, 9, 9)
    assert len(compared) < 60


def test_nearest_place_where_texts_go_on_equally():
    rng = np.random.default_rng(4)
    for _ in range(2000):
        x, y = (rng.choice(list("abcd"), rng.integers(1, 25)).tolist() for _ in range(2))
        if x[:3] == y[:3]:
            continue
        most, run = passages.MOST_SKIPPED, passages.AGREE_AFTER
        steps = [(p + q, abs(p - q), p, q) for p in range(most + 1) for q in range(most + 1)
                 if len(x[p:p + run]) == run and x[p:p + run] == y[q:q + run]]
        assert passages._next_equal(x, 0, y, 0) == (min(steps)[2:] if steps else None)


def test_seeds_of_texts_together_are_those_of_each_alone():
    rng = np.random.default_rng(6)
    texts = [rng.choice([b"a", b"b", b"c"] if i % 2 else [b"%d" % k for k in range(99)], rng.integers(0, 90)).tolist() for i in range(200)]
    for choose, length in ((passages.seeds, passages.SEED_WORDS), (passages.probes, passages.PROBE_WORDS)):
        hashed = [passages.word_hashes(words, length) for words in texts]
        together = choose(np.concatenate(hashed), np.cumsum([len(h) for h in hashed]))
        alone = [(i, *row[1:]) for i, h in enumerate(hashed) for row in zip(*(c.tolist() for c in choose(h, np.array([len(h)]))))]
        assert sorted(zip(*(c.tolist() for c in together))) == sorted(alone)


def test_each_text_is_cut_once(docs):
    plan = passages.without_repeats(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_chain_is_the_best_one():
    segments = [(0, 10, 0, 10), (12, 20, 300, 308), (14, 30, 14, 30), (35, 50, 36, 51)]
    assert passages.chain(segments)[0] == (0, 50, 0, 51)


def test_url_filters(spark):
    pages = [(1, "http://news.net/es/1", '<link rel="canonical" href="https://mirror.org/a?x=1&amp;y=2">'),
             (2, "HTTP://Mirror.ORG/a?x=1&y=2#top", None), (3, "http://far.org/", '<META http-equiv=refresh content="0; URL=//mirror.org/a?x=1&y=2">'),
             (4, "http://www.example.com/en/x", "<link href='http://q.org/z' rel=canonical>"), (5, "http://q.org/z", ""),
             (6, "http://bad.net/fr/", '<link rel=canonical href=http://q.org/z>'), (7, None, None), (8, "no address", "<p>"), (8, "no address", "<p>"),
             (9, "http://example.com/en/1", ""), (10, "http://example.com", ""), (11, "http://lone.org/b", '<link rel=canonical href="/c">')]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = spark.createDataFrame(url_filters.RULES, "rule_verdict string, rule_host string, rule_path string")
    rows = url_filters.judge_pages(df, rules, url_filters.page_links(df)).collect()
    assert len(rows) == len(pages)
    verdict = {r.id: (r.rule, r.verdict) for r in rows}
    assert verdict == {1: ("net/es/", "block"), 2: (None, "block"), 3: (None, "block"), 4: ("www.example.com/en/", "allow"), 5: (None, "allow"),
                       6: ("net/fr/", "block"), 7: (None, "allow"), 8: (None, "allow"), 9: ("example.com/en/", "block"), 10: (None, "allow"), 11: (None, "allow")}
    assert url_filters.judge_pages(df.limit(0), rules, url_filters.page_links(df.limit(0))).count() == 0


def test_links_are_read_as_seen_from_their_page(spark):
    links = {("http://a.org", "page.html"): "a.org/page.html", ("http://a.org/b/c", "page.html"): "a.org/b/page.html",
             ("http://a.org/b", "/go?u=http://bad.net/fr/1"): "a.org/go?u=http://bad.net/fr/1", ("http://a.org/b", "https://c.org/d"): "c.org/d",
             ("http://a.org", "//c.org/d"): "c.org/d"}
    pages = spark.createDataFrame([(u, f'<link rel="canonical" href="{t}">') for u, t in links], "url string, html string")
    assert sorted(r.b for r in url_filters.page_links(pages).collect()) == sorted(links.values())


@pytest.mark.parametrize("rows", [4, 600])
def test_nearest_vectors(spark, rows, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(rows, 24))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[rows // 2:rows // 2 + 40] = vectors[0]  # one very common vector
    table = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (None, [1.0] * 24), (9100, [1.0, 2.0]), (1, table[1][1])]
    df = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")
    found = defaultdict(dict)
    for r in neighbours.nearest(df, lambda i: i % 100 == 0).collect():
        found[r.query_id][r.rank] = (r.id, r.score)
    assert set(found) == set(range(0, rows, 100))
    hits = total = 0
    for q, ranked in found.items():
        scores = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(rows), scores)) if i != q][:10]
        assert sorted(ranked) == list(range(1, len(best) + 1))
        hits, total = hits + len({i for i, _ in ranked.values()} & set(best)), total + len(best)
        assert all(abs(scores[i] - s) < 1e-12 for i, s in ranked.values())
    assert hits >= 0.9 * total


def test_words_around_line_ends_do_not_crowd_out_others():
    encoder = WordIds(tokenizer_file("byte_bpe_50k.json"))
    words = [a + b for a in "abcdef" for b in "uvwxyz"]
    text = " ".join(f"{a}\n{b}" for a in words for b in words)
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoder.first) + len(encoder.later) <= 2 * len(words)
