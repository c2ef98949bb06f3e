"""SentencePiece encoding with reproducible variety, and decoding.

Byte-pair encoding merges neighbouring pieces in order of their scores.  With
merge dropout some of these merges are skipped, anew at each occurrence of a word,
so the same text is cut in different ways in different places, which makes a model
trained on it robust.  Which merges are skipped follows from the seed, the document
and the word's place in it, so a job can be repeated exactly.
Every way of cutting decodes to the same text.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import few_rows, table

SPACE = "▁"
DROPOUT = 0.1
#: Words whose pieces one Python worker keeps; beyond it those not used lately go.
CACHED_WORDS = 1 << 18

#: Words of more characters are merged with a heap.
LONG_WORD = 48
NEVER = float("inf")
#: So many words are merged side by side.
SIDE_BY_SIDE = 4096

_MASK, _FACTOR = (1 << 64) - 1, 6364136223846793005


def model_file(name: str, folder: str | None = None) -> bytes:
    """The content of a model file in `folder` (default: TOKENIZER_DIR), read where the job is planned."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _draws(key: int, n: int) -> np.ndarray:
    """`n` random 64-bit numbers that follow from the key (SplitMix64)."""
    z = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


class _Recent(dict):
    """Values by key; beyond `CACHED_WORDS` of them those not used lately go."""

    def __init__(self):
        self.older = {}

    def keep(self, key, value) -> None:
        if len(self) >= CACHED_WORDS // 2:
            self.older = self.copy()
            self.clear()
        self[key] = value

    def __missing__(self, key):
        if (found := self.older.get(key)) is not None:
            self.keep(key, found)
        return found


class PieceCodec:
    """Encodes and decodes with a SentencePiece byte-pair model that falls back to bytes."""

    def __init__(self, model: bytes, seed: int = 0, dropout: float = DROPOUT):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.processor, self.seed = processor, seed
        self.log_kept = math.log1p(-dropout) if dropout else 0.0
        self.rank: dict[str, float] = {}
        self.number: dict[str, int] = {}
        self.byte_ids, spelled = [0] * 256, []
        for i in range(processor.get_piece_size()):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                value = int(piece[3:-1], 16)
                self.byte_ids[value] = i
                spelled.append(bytes([value]))
            elif processor.is_control(i) or processor.is_unknown(i):
                spelled.append(b"")
            else:
                self.rank[piece], self.number[piece] = -processor.get_score(i), i
                spelled.append(piece.replace(SPACE, " ").encode())
        if any(SPACE in piece.lstrip(SPACE) for piece in self.rank) or not any(self.byte_ids):
            raise ValueError("the model joins words or cannot spell bytes")
        self.pieces = pa.array(spelled, pa.large_binary())
        #: Whether a piece begins with a space, as the first of each word does.
        self.begins = np.array([processor.id_to_piece(i).startswith(SPACE) for i in range(len(spelled))])
        #: Ids of bytes inside a character, which begin no piece of their own.
        self.inner, self.last_byte = set(self.byte_ids[0x80:0xC0]), max(self.byte_ids)
        self.plain = _Recent()
        #: Numbers of single characters, and for each pair of pieces that can merge what it gives.
        self.letters = np.full(0x110000, -1, np.int32)
        for piece, i in self.number.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        self.space = int(self.letters[ord(SPACE)])
        self.letters[[ord(SPACE), ord(" ")]] = -1
        pairs = sorted((a << 32 | b, i) for piece, i in self.number.items() for cut in range(1, len(piece))
                       if (a := self.number.get(piece[:cut])) is not None and (b := self.number.get(piece[cut:])) is not None)
        self.pairs, self.joined = np.array([*pairs, (1 << 62, 0)], np.int64).T.copy()
        self.ranks = np.array([-processor.get_score(i) for i in range(len(spelled))])

    def _counted(self, word: str, ids: list[int]) -> tuple[bytes, int]:
        """Ids of one word, and how many merges they took."""
        inner = sum(map(self.inner.__contains__, ids)) if min(ids) <= self.last_byte else 0
        return array("I", ids).tobytes(), 1 + len(word) - len(ids) + inner

    def _plain(self, words: list[str]) -> list[tuple[bytes, int]]:
        """For each word its ids with the space before it if no merge is skipped, and the number of merges."""
        found = list(map(self.plain.__getitem__, words))
        if None not in found:
            return found
        new = dict.fromkeys(w for w, known in zip(words, found) if known is None)
        simple = [w for w in new if w and " " not in w and SPACE not in w]
        ids = self.processor.encode(" ".join(simple))
        starts = [*np.flatnonzero(self.begins[ids]).tolist(), len(ids)] if ids else [0]
        if len(starts) == len(simple) + 1:
            new.update((w, ids[a:b]) for w, a, b in zip(simple, starts, starts[1:]))
        for word, ids in new.items():
            new[word] = self._counted(word, ids or self._cut(word, 0, NEVER))
            self.plain.keep(word, new[word])
        return [known or new[w] for w, known in zip(words, found)]

    def _varied(self, words: list[str], draws: np.ndarray, kept: np.ndarray) -> list[bytes]:
        """What `_cut` gives for each word with its draw and number of merges kept, for many words at once."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = self.letters[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        ends = np.cumsum(sizes)
        unknown = np.concatenate([[0], np.cumsum(letters < 0)])
        common = (sizes < LONG_WORD) & (unknown[ends] == unknown[ends - sizes]) & (self.space >= 0)
        out: list[bytes] = [b""] * len(words)
        for i in np.flatnonzero(~common).tolist():
            out[i] = array("I", self._cut(words[i], int(draws[i]), int(kept[i]))).tobytes()
        # Words of similar length go together.
        order = np.flatnonzero(common)
        order = order[np.argsort(sizes[order], kind="stable")]
        for some in np.array_split(order, range(SIDE_BY_SIDE, len(order), SIDE_BY_SIDE)):
            if not len(some):
                continue
            place = np.arange(sizes[some].max())
            inside = place < sizes[some, None]
            parts = np.full((len(some), len(place) + 2), -1)
            parts[:, 0] = self.space
            parts[:, 1:-1][inside] = letters[((ends - sizes)[some, None] + place)[inside]]
            parts = self._merge_all(parts, draws[some], kept[some])
            raw, at = parts[parts >= 0].astype("<u4").tobytes(), 0
            for i, n in zip(some.tolist(), (4 * (parts >= 0).sum(axis=1)).tolist()):
                out[i] = raw[at:at + n]
                at += n
        return out

    def _pair(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What pairs of pieces merge to, and the rank of that merge."""
        key = np.where((a < 0) | (b < 0), -1, a << 32 | b)
        at = np.searchsorted(self.pairs, key)
        joined = self.joined[at]
        return joined, np.where(self.pairs[at] == key, self.ranks[joined], NEVER)

    def _merge_all(self, parts: np.ndarray, draws: np.ndarray, kept: np.ndarray) -> np.ndarray:
        """The agendas of many words, one step of each at a time; a row holds the pieces of a word, then -1."""
        done, row = parts.copy(), np.arange(len(parts))
        joined, rank = self._pair(parts[:, :-1], parts[:, 1:])
        place = np.arange(parts.shape[1])
        while len(row):
            every = np.arange(len(row))
            i = rank.argmin(axis=1)
            going = rank[every, i] < NEVER
            if not going.all():
                done[row[~going]] = parts[~going]
                row, parts, joined, rank, draws, kept, i = (x[going] for x in (row, parts, joined, rank, draws, kept, i))
                every = every[:len(row)]
            skip = kept == 0
            rank[every[skip], i[skip]] = NEVER
            draws = np.where(skip, draws * np.uint64(_FACTOR) + np.uint64(1), draws)
            kept = kept - 1
            kept[skip] = self._until_skips(draws[skip])
            every, i = every[~skip], i[~skip]
            parts[every, i] = joined[every, i]
            # What lies behind the merged pair moves up by one.
            source = np.minimum(place + (place > i[:, None]), place[-1])
            parts[every] = parts[every[:, None], source]
            source = np.minimum(place[:-1] + (place[:-1] >= i[:, None]), place[-2])
            joined[every], rank[every] = joined[every[:, None], source], rank[every[:, None], source]
            for rows, left in ((every, i), (every[i > 0], i[i > 0] - 1)):
                joined[rows, left], rank[rows, left] = self._pair(parts[rows, left], parts[rows, left + 1])
        return done

    def _cut(self, word: str, draw: int, kept: float) -> list[int]:
        """Ids of one word with the space before it, by its merges.

        The agenda holds possible merges, best score first and leftmost among
        equals.  Each merge whose turn it is, is skipped for good with the same
        probability: `kept` merges are made until the first that is skipped, and
        `draw` gives the number of merges between it and each later one."""
        # A space sign of the text itself is no space: it never merges and is spelled in bytes.
        parts = [SPACE, *word] if SPACE not in word and " " not in word else [
            SPACE, *(SPACE if c == " " else "\0" + c if c == SPACE else c for c in word)]
        parts = self._merge(parts, draw, kept) if len(parts) <= LONG_WORD else self._merge_long(parts, draw, kept)
        ids, number = [], self.number.get
        for part in parts:
            if (known := number(part)) is not None:
                ids.append(known)
            else:
                ids.extend(self.byte_ids[b] for b in part.lstrip("\0").encode("utf-8", "surrogatepass") or b"\0")
        return ids

    def _until_skip(self, draw: int) -> float:
        return math.log(((draw >> 11) + 1) / (1 << 53)) // self.log_kept if self.log_kept else NEVER

    def _until_skips(self, draws: np.ndarray) -> np.ndarray:
        """The same for many numbers."""
        return (np.log(((draws >> np.uint64(11)) + np.uint64(1)) / (1 << 53)) / self.log_kept).astype(np.int64)

    def _merge(self, parts: list[str], draw: int, kept: float) -> list[str]:
        """The agenda as a plain list with a place for each pair of neighbours: best for short words."""
        rank = self.rank.get
        agenda = [rank(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while agenda and (best := min(agenda)) < NEVER:
            i = agenda.index(best)
            if not kept:
                agenda[i] = NEVER
                draw = draw * _FACTOR + 1 & _MASK
                kept = self._until_skip(draw)
                continue
            kept -= 1
            parts[i] += parts.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = rank(parts[i] + parts[i + 1], NEVER)
            if i:
                agenda[i - 1] = rank(parts[i - 1] + parts[i], NEVER)
        return parts

    def _merge_long(self, start: list[str], draw: int, kept: float) -> list[str]:
        """The same with a heap and linked neighbours, so that time hardly grows faster than length."""
        rank, parts, n = self.rank, [*start, ""], len(start)
        after, before = [*range(1, n + 1), n], [*range(-1, n)]
        agenda = [(rank[pair], i, pair) for i in range(n - 1) if (pair := parts[i] + parts[i + 1]) in rank]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if not parts[i] or not parts[j] or parts[i] + parts[j] != pair:
                continue
            if not kept:
                draw = draw * _FACTOR + 1 & _MASK
                kept = self._until_skip(draw)
                continue
            kept -= 1
            parts[i], parts[j] = pair, ""
            k = after[i] = after[j]
            before[k] = i
            for left, right in ((i, k), (before[i], i)):
                if left >= 0 and right < n and (joined := parts[left] + parts[right]) in rank:
                    heappush(agenda, (rank[joined], left, joined))
        return [part for part in parts if part]

    def encode(self, text: str, document: int = 0) -> bytes:
        """Little-endian 32-bit ids."""
        return self.encode_all([text], [document])[0]

    def encode_all(self, texts: list[str | None], documents: list[int]) -> list[bytes | None]:
        """Little-endian 32-bit ids of each text.

        Seed, document and place of a word decide which of its merges are skipped, so each occurrence is cut anew."""
        coded: list[list[bytes] | None] = []
        varied: list[tuple[list[bytes], int]] = []
        again, all_draws, all_kept = [], [], []
        for text, document in zip(texts, documents):
            if not text:
                coded.append(None if text is None else [])
                continue
            # Words between single spaces; where there are more, each word keeps the spaces before its last.
            words = [w[1:] for w in re.findall(" +[^ ]*", " " + text)] if "  " in text or text[0] == " " else text.split(" ")
            ids, merges = map(list, zip(*self._plain(words)))
            coded.append(ids)
            if self.log_kept:
                draws = _draws(xxhash.xxh64_intdigest(b"%d" % document, self.seed & _MASK), len(words))
                kept = self._until_skips(draws)
                changed = np.flatnonzero(kept < merges)
                all_draws.append(draws[changed])
                all_kept.append(kept[changed])
                for i in changed.tolist():
                    again.append(words[i])
                    varied.append((ids, i))
        if again:
            for (ids, i), cut in zip(varied, self._varied(again, np.concatenate(all_draws), np.concatenate(all_kept))):
                ids[i] = cut
        return [None if ids is None else b"".join(ids) for ids in coded]

    def decode(self, coded: pa.ListArray) -> list[str | None]:
        """The text of each list of ids; the model's first space is not part of it."""
        ends = coded.offsets.to_numpy()
        spelled = self.pieces.take(coded.values[ends[0]:ends[-1]])  # all bytes in a row
        at = np.frombuffer(spelled.buffers()[1], np.int64)[ends - ends[0]].tolist()
        raw = memoryview(spelled.buffers()[2] or b"")
        texts = [str(raw[a:b], "utf-8", "replace") for a, b in zip(at, at[1:])]
        return [t.removeprefix(" ") if known else None for t, known in zip(texts, coded.is_valid().to_pylist())]


_codecs: dict[tuple, PieceCodec] = {}


def piece_codec(model: bytes, seed: int = 0, dropout: float = DROPOUT) -> PieceCodec:
    """The codec for a model, kept with its caches while the Python worker lives."""
    key = (hashlib.sha1(model).digest(), seed, dropout)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = PieceCodec(model, seed, dropout)
    return _codecs[key]


def encode_texts(docs: DataFrame, model: bytes, seed: int = 0, dropout: float = DROPOUT,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id`, `ids` for each row of `docs`.

    The id is part of what decides which merges are skipped.  A null text has null ids,
    an empty one none.  `dropout` 0 gives the model's own encoding."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(shared.value, seed, dropout)
        for batch in few_rows(batches):
            texts, keys = batch.column(2).to_pylist(), batch.column(1).to_pylist()
            coded = codec.encode_all(texts, keys)
            ends = np.cumsum([0, *(len(c or b"") // 4 for c in coded)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(c for c in coded if c), "<i4"))
            missing = pa.array([c is None for c in coded])
            ids = pa.ListArray.from_arrays(pa.array(ends), values, mask=missing) if len(coded) else pa.array([], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("key"),
                       F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, ids array<int>")


def decode_ids(coded: DataFrame, model: bytes, seed: int = 0, dropout: float = DROPOUT) -> DataFrame:
    """`coded` (`id`, `ids`) with the decoded `text`; null ids give a null text.

    Decoding needs neither seed nor dropout; giving those of the encoding lets
    a worker that did both use one codec."""
    shared = coded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(shared.value, seed, dropout)
        for batch in few_rows(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codec.decode(batch.column(1)), pa.string())],
                                             ["id", "ids", "text"])

    kind = coded.schema["id"].dataType.simpleString()
    return coded.select("id", "ids").mapInArrow(run, f"id {kind}, ids array<int>, text string")


def document_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded with merge dropout: its ids, and the text decoded from them."""
    model = model_file("piece_bpe_32k.model", tokenizer_dir)
    return decode_ids(encode_texts(table(spark, root, "documents"), model), model).withColumnRenamed("id", "doc_id")
