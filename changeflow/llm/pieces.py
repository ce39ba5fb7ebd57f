"""SentencePiece encoding and decoding as shortest paths.

A model is compiled into a transducer: the normaliser (blanks become a visible mark, one goes in front),
the pieces, and single bytes for characters that no piece has. Composed with a text it is a lattice of
pieces, and the encoding is its shortest path, where weights add up along a path and the least sum wins.

For a unigram model a piece weighs its negative score. A byte-pair model has no such weights: its encoding
is the one path on which no two neighbours would have been merged across their border. There, arcs run
between pairs of pieces, and a pair that merging would have broken up has no arc.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.sources.tables import read_table

BLANK = "▁"
# Texts are encoded in words with the blanks before them, which no piece crosses.
UNIT = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
NORMAL, BYTE, USER_DEFINED, UNUSED = 1, 6, 4, 5
UNIGRAM, BPE = 1, 2
# Words whose encoding a task remembers, at most.
REMEMBERED = 600_000


class PieceTransducer:
    """Encoder and decoder of a SentencePiece model, given as the bytes of its file.

    It takes unigram and byte-pair models with the identity normaliser and byte fallback, whose pieces keep
    within words; others are refused."""

    def __init__(self, model_file: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto.FromString(model_file)
        rules = model.normalizer_spec
        self.bpe = model.trainer_spec.model_type == BPE
        if model.trainer_spec.model_type not in (UNIGRAM, BPE) or not model.trainer_spec.byte_fallback:
            raise ValueError("the model must be a unigram or byte-pair model with byte fallback")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("the model must have the identity normaliser")
        self.front = BLANK if rules.add_dummy_prefix else ""
        self.texts = [p.piece for p in model.pieces]
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        if any(p.type in (USER_DEFINED, UNUSED) for p in model.pieces) or any(BLANK in p[1:] and p.strip(BLANK) for p in self.ids):
            raise ValueError("pieces must be plain and keep within words")
        self.scores = {p: model.pieces[i].score for p, i in self.ids.items()}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.blanks = max((len(p) for p in self.ids if not p.strip(BLANK)), default=1)
        self.starts = {p[:i] for p in self.ids for i in range(1, len(p) + 1)}
        # No piece joins letters with other characters, but for a few letters such as raised digits.
        mixed = re.compile(r"[^\W\d_](?=[\W\d_])|(?<=[\W\d_])[^\W\d_]")
        odd = re.escape("".join(sorted({c for p in self.ids for c in mixed.findall(p.lstrip(BLANK))})))
        self.parts = re.compile(rf"{BLANK}*[^\W\d_{odd}]+|{BLANK}*(?:(?!{BLANK})[\W\d_{odd}])+|{BLANK}+")
        self.borders: dict[str, dict[str, bool]] = {}
        self.edges: dict[str, tuple[list, list]] = {}
        self.known: dict[str, list[int]] = {}
        self.older: dict[str, list[int]] = {}

    def merges(self, piece: str) -> tuple[list[tuple[str, float, float]], list[tuple[str, float, float]]]:
        """The symbols at the left and right edge of a piece while it is merged, each with the times from
        and until which it stands there. Merges run from the highest score down."""
        if piece not in self.edges:
            parts, last = list(piece), -np.inf
            left, right = [[parts[0], -np.inf, np.inf]], [[parts[-1], -np.inf, np.inf]]
            while len(parts) > 1:
                joined = [(-self.scores.get(a + b, -np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
                last, i = min(joined)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
                if i == 0:
                    left[-1][2] = last
                    left.append([parts[0], last, np.inf])
                if i == len(parts) - 1:
                    right[-1][2] = last
                    right.append([parts[-1], last, np.inf])
            self.edges[piece] = [tuple(x) for x in left], [tuple(x) for x in right]
        return self.edges[piece]

    def border(self, a: str, b: str) -> bool:
        """Whether merging keeps the border between two neighbouring pieces. At the same time, the merge
        further to the left goes first."""
        scores = self.scores
        for x, x_from, x_until in self.merges(a)[1]:
            for y, y_from, y_until in self.merges(b)[0]:
                if x + y in scores and max(x_from, y_from) < min(x_until, y_until):
                    time = -scores[x + y]
                    if time < x_until and time <= y_until:
                        return False
        return True

    def arcs(self, text: str, start: int) -> list[str]:
        """Pieces that go on from a place, the longest last. A character without a piece stands for itself."""
        found = [text[start]]
        for stop in range(start + 2, len(text) + 1):
            piece = text[start:stop]
            if piece not in self.starts:
                break
            if piece in self.scores:
                found.append(piece)
        return found

    def shortest_path(self, text: str) -> list[str]:
        """Pieces of the least total weight that spell the text."""
        return self.only_path(text) if self.bpe else self.lightest_path(text)

    def only_path(self, text: str) -> list[str]:
        """For a byte-pair model: all arcs weigh nothing, so the first path to reach the end is the shortest."""
        path, place, size = [""], 0, len(text)
        open_ = [self.arcs(text, 0)]
        dead: set[tuple[int, str]] = set()
        while place < size:
            arcs = open_[-1]
            before = path[-1]
            known = self.borders.get(before)
            if known is None:
                known = self.borders[before] = {}
            while arcs:
                piece = arcs.pop()
                kept = known.get(piece)
                if kept is None:
                    kept = known[piece] = not before or self.border(before, piece)
                if kept and (not dead or (place + len(piece), piece) not in dead):
                    path.append(piece)
                    place += len(piece)
                    if place < size:
                        open_.append(self.arcs(text, place))
                    break
            else:
                open_.pop()
                path.pop()
                dead.add((place, before))
                place -= len(before)
        return path[1:]

    def lightest_path(self, text: str) -> list[str]:
        """For a unigram model: the best sum at every place, from left to right."""
        best: list[tuple[float, str]] = [(0.0, "")] + [(np.inf, "")] * len(text)
        for start in range(len(text)):
            for piece in self.arcs(text, start):
                # A character without a piece costs more than any path of pieces.
                total = best[start][0] - self.scores.get(piece, -1e6)
                if total < best[start + len(piece)][0]:
                    best[start + len(piece)] = (total, piece)
        place, path = len(text), []
        while place:
            path.append(best[place][1])
            place -= len(path[-1])
        return path[::-1]

    def unit(self, text: str) -> list[int]:
        """Ids of a word with the blanks before it, or of blanks alone."""
        word = text.lstrip(BLANK)
        blanks = len(text) - len(word)
        path = self.shortest_path(text[blanks - 1 :] if word and blanks else word) if word else []
        if path and blanks:
            # The last blank belongs to the word unless no piece joins them; further blanks join from the left.
            blanks -= 1
            if path[0] == BLANK:
                blanks += 1
                path = path[1:]
        path = [BLANK * min(self.blanks, blanks - i) for i in range(0, blanks, self.blanks)] + path
        return [i for p in path for i in ([self.ids[p]] if p in self.ids else [self.bytes[b] for b in p.encode()])]

    def new_unit(self, text: str) -> list[int]:
        """Ids of a word that isn't remembered. Its letters often are, from a word with other marks around them."""
        parts = self.parts.findall(text)
        if len(parts) == 1:
            return self.unit(text)
        out: list[int] = []
        for part in parts:
            ids = self.known.get(part)
            if ids is None:
                ids = self.known[part] = self.older.get(part) or self.unit(part)
            out += ids
        return out

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        if len(self.known) > REMEMBERED:
            # What was used since the last time is found again in the older half.
            self.older, self.known, self.borders = self.known, {}, {}
        known, out = self.known, []
        for unit in UNIT.findall(self.front + text.replace(" ", BLANK)):
            ids = known.get(unit)
            if ids is None:
                ids = known[unit] = self.older.get(unit) or self.new_unit(unit)
            out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for; bytes that are no valid UTF-8 become replacement characters."""
        texts, byte_of = self.texts, self.byte_of
        if byte_of.keys().isdisjoint(ids):
            text = "".join([texts[i] for i in ids])
        else:
            text = b"".join(bytes([byte_of[i]]) if i in byte_of else texts[i].encode() for i in ids).decode(errors="replace")
        return text.replace(BLANK, " ")[len(self.front) :]


def model_bytes(path: str | None = None) -> bytes:
    """A model file, to send to the tasks; by default piece_bpe_32k.model in TOKENIZER_DIR."""
    import os

    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def mapped(df: DataFrame, model: bytes, change: Callable[[PieceTransducer, object], object], kind: pa.DataType, schema: str) -> DataFrame:
    """(id, value) to (id, changed value), nulls staying null."""

    def change_batches(batches) -> Iterator[pa.RecordBatch]:
        transducer = PieceTransducer(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                values = [None if x.as_py() is None else change(transducer, x.as_py()) for x in part.column(1)]
                yield pa.record_batch([part.column(0), pa.array(values, kind)], names=["doc_id", "value"])

    return df.mapInArrow(change_batches, schema)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id and ids of every row's text, in the order of the rows.

    A null text has null ids and an empty one none. Repeated rows are encoded each; a null ``doc_id`` stays
    null; other columns are not read."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return mapped(texts, model, lambda t, text: t.encode(text), pa.list_(pa.int32()), "doc_id long, value array<int>").withColumnRenamed("value", "ids")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id and text of every row of ids, the inverse of ``encode_documents``."""
    ids = encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>"))
    return mapped(ids, model, lambda t, ids: t.decode(ids), pa.string(), "doc_id long, value string").withColumnRenamed("value", "text")


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """For every row: the number of its ids, their checksum (little-endian unsigned 32-bit), the number of
    single bytes among them, and the hash of the text decoded from them."""

    def there_and_back(batches) -> Iterator[pa.RecordBatch]:
        import zlib

        transducer = PieceTransducer(model)
        first, last = min(transducer.byte_of), max(transducer.byte_of)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = transducer.encode(text.as_py() or "")
                array = np.array(ids, dtype="<u4")
                rows.append((len(ids), zlib.crc32(array.tobytes()), int(((array >= first) & (array <= last)).sum()), None if text.as_py() is None else transducer.decode(ids)))
            columns = list(map(list, zip(*rows))) or [[], [], [], []]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.record_batch([batch.column(0), *map(pa.array, columns, kinds)], names=["doc_id", "n_ids", "ids_crc32", "n_bytes", "decoded"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    out = texts.mapInArrow(there_and_back, "doc_id long, n_ids long, ids_crc32 long, n_bytes long, decoded string")
    return out.select("doc_id", "n_ids", "ids_crc32", "n_bytes", F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents``, encoded and decoded."""
    return round_trip(read_table(spark, data_dir, "documents"), model_bytes())
