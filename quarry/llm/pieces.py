"""SentencePiece encoding and decoding by a max-plus scan that also splits giant documents.

An encoding is a path over the text whose steps are vocabulary pieces. A step
after the piece ``p`` with the piece ``q`` weighs

* in a unigram model, the score of ``q``;
* in a byte-pair model, 0 if merging the text ``p + q`` on its own ends in just
  these two pieces, and minus infinity otherwise. The merged encoding of a text
  is the only path without a forbidden step, since a merge across the border of
  two pieces would also happen in those two alone.

The best path is found from left to right. No piece of the usual vocabularies
reaches over the start of a word, so each word is one short scan, whose result
a worker remembers. Texts beyond a length are cut into chunks that different
tasks scan: a chunk yields a matrix from the pieces that may cover its first
border to those that may cover its last, the matrices are combined per text,
and each chunk then traces back its own pieces.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from quarry.llm.common import free_name, with_field
from quarry.session import read_table

SPACE = "▁"
#: Words whose pieces a worker remembers before it starts afresh.
REMEMBERED = 200_000
#: Characters by which the pieces that may begin at an offset are looked up.
HEAD = 4
#: Token ids in one Arrow batch that a task hands on.
BATCH_IDS = 1_000_000

CHUNK = pa.schema([("key", pa.string()), ("no", pa.int32()), ("part", pa.string()), ("first", pa.int32()), ("last", pa.int32())])
CELL = pa.schema([("key", pa.string()), *((n, pa.int32()) for n in ("no", "a", "b", "c", "d")), ("w", pa.float64())])


class Vocabulary(dict):
    """The pieces of a model. As a mapping: from a word to the int32 ids of its pieces, as bytes."""

    def __init__(self, model: bytes, unigram: bool = False):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = SentencePieceProcessor(model_proto=model)
        size = range(self.model.get_piece_size())
        special = {i for i in size if self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)}
        names = [self.model.id_to_piece(i) for i in size]
        self.ids = {names[i]: i for i in size if i not in special and not self.model.is_unused(i)}
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [i for i in size if self.model.is_byte(i)]
        self.unigram = unigram
        self.unknown = min(self.scores.values()) - 10
        self.longest = max(map(len, self.ids))
        self.own = {piece: piece for piece in self.ids}
        lengths: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > HEAD:
                lengths.setdefault(piece[:HEAD], set()).add(len(piece))
        self.longer = {head: sorted(found, reverse=True) for head, found in lengths.items()}
        self.heads: dict[str, tuple[list[int], list[str]]] = {}
        self.steps: dict[str | None, dict[str, bool]] = {}
        self.known_steps = 0
        self.raw = [bytes([int(names[i][3:5], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i) else names[i].replace(SPACE, " ").encode() for i in size]
        long = [piece for piece in self.ids if len(piece) > 1]
        if any(SPACE in piece.lstrip(SPACE) for piece in long):
            self.words, self.after_space = re.compile(r"(?s).+"), None
        else:
            alone = "".join(c for c in "\n\t\r" if not any(c in piece for piece in long))
            self.after_space = AfterSpace(self)
            self.words = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + f"|[{alone}]" * bool(alone))

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self.word_ids(word)
        if len(word) < 100:
            self[word] = ids
        return ids

    def word_ids(self, word: str) -> bytes:
        if self.unigram or len(word) > 100:
            return self.numbered(self.path(word, len(word), None))
        return self.numbered(self.walk(word))

    def starting(self, head: str) -> tuple[list[int], list[str]]:
        """Lengths of the longer pieces that may begin like ``head``, and the pieces within it; longest first.

        A character outside the vocabulary counts as a piece.
        """
        if len(self.heads) >= REMEMBERED // 2:
            self.heads.clear()
        short = [self.own[head[:n]] for n in range(len(head), 0, -1) if head[:n] in self.own]
        self.heads[head] = found = self.longer.get(head, []), short if head[0] in self.own else [*short, head[0]]
        return found

    def walk(self, word: str) -> list[str]:
        """The path without a forbidden step through a word of a byte-pair model.

        It tries the longest piece first and goes back where none can follow.
        Only one such path leads to any offset, so none is visited twice.
        """
        heads, own = self.heads, self.own
        pieces: list[str] = []
        closed: set[int] = set()
        at, end, before = 0, len(word), None
        while at < end:
            head = word[at : at + HEAD]
            longer, found = heads.get(head) or self.starting(head)
            if longer:
                found = [own[piece] for n in longer if (piece := word[at : at + n]) in own] + found
            steps = self.steps.get(before) or {}
            for piece in found:
                if steps[piece] if piece in steps else self.follows(before, piece):
                    if not closed or at + len(piece) not in closed:
                        pieces.append(piece)
                        at += len(piece)
                        before = piece
                        break
            else:
                closed.add(at)
                at -= len(pieces.pop())
                before = pieces[-1] if pieces else None
        return pieces

    def numbered(self, pieces: list[str]) -> bytes:
        """The ids of pieces; a character outside the vocabulary becomes its bytes or the unknown id."""
        try:
            return array("i", map(self.ids.__getitem__, pieces)).tobytes()
        except KeyError:
            ids: list[int] = []
        for piece in pieces:
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.bytes:
                ids += [self.bytes[b] for b in piece.encode(errors="replace")]
            elif ids[-1:] != [self.model.unk_id()]:
                ids.append(self.model.unk_id())
        return array("i", ids).tobytes()

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, best score first and leftmost among equals, while a piece comes of it."""
        parts, score, none = list(text), self.scores.get, float("-inf")
        gains = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > none:
            i = gains.index(best)
            parts[i] += parts.pop(i + 1)
            del gains[i]
            if i:
                gains[i - 1] = score(parts[i - 1] + parts[i], none)
            if i < len(gains):
                gains[i] = score(parts[i] + parts[i + 1], none)
        return parts

    def follows(self, before: str | None, piece: str) -> bool:
        """Whether merging ``before + piece`` in a byte-pair model ends in just these two."""
        steps = self.steps.setdefault(before, {})
        if piece not in steps:
            if self.known_steps >= 2 * REMEMBERED:
                self.steps.clear()
                self.known_steps = 0
            self.known_steps += 1
            steps[piece] = self.merged((before or "") + piece) == [x for x in (before, piece) if x is not None]
        return steps[piece]

    def step(self, before: str | None, piece: str) -> float | None:
        """The weight of reading ``piece`` after ``before`` (None: at a border no piece reaches over); None is minus infinity."""
        if self.unigram:
            return self.scores.get(piece, self.unknown)
        return 0.0 if self.follows(before, piece) else None

    def scan(self, text: str, end: int, before: str | None) -> tuple[list[float | None], list[int]]:
        """For every offset up to ``end``: the weight of the best path to it, and where its last piece begins."""
        best: list[float | None] = [0.0] + [None] * end
        begin, read = [0] * (end + 1), [before] * (end + 1)
        ids, longest = self.ids, self.longest
        for i in range(1, end + 1):
            for j in range(i - longest if i > longest else 0, i):
                piece = text[j:i]
                if (piece not in ids and i - j > 1) or best[j] is None:
                    continue
                weight = self.step(read[j], piece)
                if weight is not None and (best[i] is None or best[j] + weight > best[i]):
                    best[i], begin[i], read[i] = best[j] + weight, j, piece
                    if not self.unigram:  # no other piece can follow without a forbidden step
                        break
        return best, begin

    def path(self, text: str, end: int, before: str | None) -> list[str]:
        """The pieces of the best path to ``end``."""
        begin, pieces = self.scan(text, end, before)[1], []
        while end:
            pieces.append(text[begin[end] : end])
            end = begin[end]
        return pieces[::-1]

    def encode(self, text: str) -> np.ndarray:
        text = self.model.normalize(text)
        if self.after_space is not None and text.startswith(SPACE) and 2 * SPACE not in text:
            return np.frombuffer(b"".join(map(self.after_space.__getitem__, text[1:].split(SPACE))), np.int32)
        return np.frombuffer(b"".join(map(self.__getitem__, self.words.findall(text))), np.int32)

    # Chunks: ``text`` is a chunk with some characters before and after it, which begins at ``first`` and ends at ``last``.

    def covering(self, text: str, at: int) -> list[tuple[int, int]]:
        """Begin and end, counted from ``at``, of the pieces that can hold the character before ``at``."""
        spans = ((i, j) for i in range(max(0, at - self.longest), at) for j in range(at, min(len(text), i + self.longest) + 1))
        return [(i - at, j - at) for i, j in spans if j - i == 1 or text[i:j] in self.ids]

    def borders(self, text: str, first: int, last: int) -> list[int]:
        """Offsets well inside the chunk that no piece reaches over."""
        return [m.start() for m in self.words.finditer(text) if first + self.longest < m.start() < last - self.longest]

    def transfer(self, text: str, first: int, last: int) -> list[tuple[int, int, int, int, float]]:
        """The chunk's matrix: begin and end of the piece over its first border, the same for its last, and the best weight between.

        What lies between the outermost inner borders weighs the same on every path and is left out.
        """
        inner = self.borders(text, first, last)
        head, tail = (inner[0], inner[-1]) if inner else (None, None)
        entries = self.covering(text, first) if first else [(0, 0)]
        exits = self.covering(text, last) if last < len(text) else [(0, 0)]

        def out(start: int, before: str | None, weight: float):
            rest = text[start:]
            best, begin = self.scan(rest, last - start, before)
            for i, j in exits:
                at = last + i - start
                if at >= 0 and best[at] is not None:
                    more = self.step(rest[begin[at] : at] if at else before, text[last + i : last + j]) if j > i else 0.0
                    if more is not None:
                        yield i, j, weight + best[at] + more

        after = list(out(tail, None, 0.0)) if inner else []
        cells = []
        for i, j in entries:
            before, start = text[first + i : first + j] or None, first + j
            if not inner:
                cells += [(i, j, *cell) for cell in out(start, before, 0.0)]
            elif (weight := self.scan(text[start:], head - start, before)[0][-1]) is not None:
                cells += [(i, j, a, b, weight + w) for a, b, w in after]
        return cells

    def trace(self, text: str, first: int, last: int, entry: tuple[int, int], leave: tuple[int, int]) -> bytes:
        """The chunk's ids: the pieces after the one over its first border, up to the one over its last."""
        start, stop = first + entry[1], last + leave[0]
        before = text[first + entry[0] : start] or None
        inner = self.borders(text, first, last)
        if inner:
            ids = self.numbered(self.path(text[start:], inner[0] - start, before))
            ids += b"".join(map(self.__getitem__, self.words.findall(text[inner[0] : inner[-1]])))
            start, before = inner[-1], None
        else:
            ids = b""
        ids += self.numbered(self.path(text[start:], stop - start, before))
        return ids + self.numbered([text[stop : last + leave[1]]] if leave[1] > leave[0] else [])


class AfterSpace(dict):
    """From what stands between two single spaces to its ids; splitting at spaces is faster than matching words.

    The words of the last while are remembered: once half the room is filled,
    only those that come again are taken over.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        ids = self.older.get(text)
        if ids is None:
            if not text.isprintable():  # line breaks and tabs may be words of their own
                first, *rest = self.vocabulary.words.findall(SPACE + text)
                if rest:
                    return b"".join([self[first[1:]], *map(self.vocabulary.__getitem__, rest)])
            ids = self.vocabulary.word_ids(SPACE + text)
        if len(text) < 100:
            if len(self) >= REMEMBERED // 2:
                self.older = dict(self)
                self.clear()
            self[text] = ids
        return ids


@lru_cache(1)
def vocabulary(model: bytes, unigram: bool) -> Vocabulary:
    """One vocabulary per Python worker, kept from task to task."""
    return Vocabulary(model, unigram)


def _best_states(cells: pd.DataFrame) -> pd.DataFrame:
    """Combine the matrices of one text: the pieces over each chunk's two borders on the best path."""
    best: dict[tuple[int, int], float] = {(0, 0): 0.0}
    came: list[dict[tuple[int, int], tuple[int, int]]] = []
    chunks = [g for _, g in cells.drop_duplicates(["no", "a", "b", "c", "d"]).groupby("no", sort=True)]
    for chunk in chunks:
        reached: dict[tuple[int, int], float] = {}
        back: dict[tuple[int, int], tuple[int, int]] = {}
        for a, b, c, d, w in zip(chunk.a, chunk.b, chunk.c, chunk.d, chunk.w):
            if (a, b) in best and ((c, d) not in reached or best[a, b] + w > reached[c, d]):
                reached[c, d], back[c, d] = best[a, b] + w, (a, b)
        best = reached
        came.append(back)
    leave, rows = (0, 0), []
    for chunk, back in zip(chunks[::-1], came[::-1]):
        rows.append((chunk.key.iloc[0], chunk.no.iloc[0], *back[leave], *leave))
        leave = back[leave]
    return pd.DataFrame(rows, columns=["key", "no", "a", "b", "c", "d"])


def encode(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids", chunk_chars: int = 200_000) -> DataFrame:
    """Add the column ``ids``: the piece ids of each text under a SentencePiece model.

    ``model_file`` is read by the Spark driver and sent to the executors; it says whether it is a byte-pair or a unigram model.
    Equal to the SentencePiece library's own ids for byte-pair models and,
    apart from paths of equal weight, for unigram models. A null text has
    null ids, an empty one an empty array. Rows keep their number and their
    other columns; an earlier column named ``ids`` is replaced. Texts of more
    than ``chunk_chars`` characters are scanned in chunks of that length by
    many tasks; the pieces don't depend on it.
    """
    spark = docs.sparkSession
    with open(model_file, "rb") as f:
        model = f.read()
    unigram = ModelProto.FromString(model).trainer_spec.model_type == TrainerSpec.UNIGRAM
    longest = Vocabulary(model, unigram).longest
    if chunk_chars < 4 * longest:
        raise ValueError(f"chunk_chars must be at least {4 * longest}")
    sent = spark.sparkContext.broadcast(model)
    docs = docs.drop(ids)
    giant = F.coalesce(F.length(text) > chunk_chars, F.lit(False))

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(sent.value, unigram)
        for batch in batches:
            first, found, total = 0, [], 0
            texts = batch.column(batch.schema.get_field_index(text))
            for i, value in enumerate(texts):
                value = value.as_py()
                found.append(None if value is None else v.encode(value))
                total += 0 if value is None else len(found[-1])
                if total >= BATCH_IDS or i == len(texts) - 1:
                    ends = np.cumsum([0] + [0 if x is None else len(x) for x in found], dtype=np.int32)
                    flat = np.concatenate([x for x in found if x is not None] or [np.empty(0, np.int32)])
                    column = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat), mask=pa.array([x is None for x in found]))
                    part = batch.slice(first, len(found))
                    yield pa.RecordBatch.from_arrays([*part.columns, column], [*batch.schema.names, ids])
                    first, found, total = i + 1, [], 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(sent.value, unigram)
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                value = v.model.normalize(value.as_py())
                starts = list(range(0, max(1, len(value) - 2 * longest), chunk_chars))
                for no, (a, b) in enumerate(zip(starts, [*starts[1:], len(value)])):
                    low = max(0, a - longest)
                    yield pa.RecordBatch.from_pylist([{"key": key, "no": no, "part": value[low : b + longest], "first": a - low, "last": b - low}], CHUNK)

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(sent.value, unigram)
        for batch in batches:
            for r in batch.to_pylist():
                cells = v.transfer(r["part"], r["first"], r["last"])
                yield pa.RecordBatch.from_pylist([{"key": r["key"], "no": r["no"], "a": a, "b": b, "c": c, "d": d, "w": w} for a, b, c, d, w in cells], CELL)

    def traces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(sent.value, unigram)
        for batch in batches:
            for r in batch.to_pylist():
                found = np.frombuffer(v.trace(r["part"], r["first"], r["last"], (r["a"], r["b"]), (r["c"], r["d"])), np.int32)
                yield pa.RecordBatch.from_arrays([pa.array([r["key"]]), pa.array([r["no"]], pa.int32()), pa.array([found], pa.list_(pa.int32()))], ["key", "no", "found"])

    schema = with_field(docs, ids, ArrayType(IntegerType()))
    most = docs.filter(~giant).mapInArrow(short, schema)

    key, parts = free_name(docs, "key"), free_name(docs, "parts")
    large = docs.filter(giant).withColumn(key, F.sha2(text, 256))
    chunks = large.select(key, text).dropDuplicates([key]).mapInArrow(cut, "key string, no int, part string, first int, last int").repartition("key", "no")
    states = chunks.mapInArrow(matrices, "key string, no int, a int, b int, c int, d int, w double").groupBy("key").applyInPandas(_best_states, "key string, no int, a int, b int, c int, d int")
    traced = chunks.join(states, ["key", "no"]).mapInArrow(traces, "key string, no int, found array<int>")
    whole = traced.groupBy("key").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("no", "found"))), lambda x: x["found"])).alias(parts)).withColumnRenamed("key", key)
    return most.unionByName(large.join(whole, key).select(*docs.columns, F.col(parts).alias(ids)))


def decode(docs: DataFrame, model_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text``: what the piece ids spell; null for null ids. An earlier column of that name is replaced.

    Spark's own functions do it, so that no further Python worker holds the texts and their ids.
    """
    with open(model_file, "rb") as f:
        raw = Vocabulary(f.read()).raw
    # Some pieces are single bytes of a character, so all are joined as hexadecimal digits.
    pieces = F.split(F.lit(",".join(piece.hex() for piece in raw)), ",", -1)
    spelt = F.make_valid_utf8(F.unhex(F.array_join(F.transform(ids, lambda i: pieces[i]), "")).cast("string"))
    return docs.withColumn(text, F.regexp_replace(spelt, "^ ", ""))


def default_model() -> str:
    """The byte-pair model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = default_model()
    back = decode(encode(docs, model), model)
    return back.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.col("text").eqNullSafe(F.col("decoded")).alias("restored"))
