"""SentencePiece encoding and decoding as a shortest path through a transducer.

The transducer first rewrites characters by the model file's own table and
writes blanks as visible marks.  It then reads a text piece by piece, its states being the piece read last, and spells characters
without a piece as bytes.  In a weighted model an arc costs what its piece does,
and the cheapest path wins.  For a merge vocabulary an arc from one piece to the
next costs nothing if merging their joint text gives back just these two, and
is closed otherwise.  Either way one state for each position is enough to find
the cheapest path.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

from queuecast.llm.tables import DOC_ID, TEXT, landed

MARK = "▁"
#: Marks and the word behind them; no piece reaches from a word into the next marks.
STRETCH = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
BLANKS = re.compile(" +")
NORMAL, UNKNOWN, CONTROL, BYTE, WEIGHTS, MERGES = 1, 2, 3, 6, 1, 2
#: How much dearer than the rarest piece an unknown character is in a weighted model.
UNKNOWN_PRICE = 10.0


def any_of(characters: set[str]) -> str:
    """Pattern for one of the characters, with neighbours joined to ranges, which are faster to search than long lists."""
    codes = sorted(map(ord, characters))
    firsts = [c for c in codes if chr(c - 1) not in characters]
    lasts = [c for c in codes if chr(c + 1) not in characters]
    return "[" + "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(firsts, lasts)) + "]"


class Rewriter:
    """Replaces the longest source that begins at a position by its target and reads on behind it."""

    def __init__(self, rules: dict[str, str]):
        self.rules = rules
        self.longest = max(map(len, rules))
        # Sources of several characters are mostly letters with accents of their own: only their first two
        # characters together are a reason to look closer, so plain text is passed over in one go.
        longer = [s for s in rules if len(s) > 1]
        begins = [any_of({s for s in rules if len(s) == 1})] if len(longer) < len(rules) else []
        if longer:
            begins.insert(0, f"{any_of({s[0] for s in longer})}(?={any_of({s[1] for s in longer})})")
        self.begins = re.compile("|".join(begins))

    def __call__(self, text: str) -> str:
        out, at = [], 0
        for found in self.begins.finditer(text):
            begin = found.start()
            if begin < at:
                continue
            for end in range(min(len(text), begin + self.longest), begin, -1):
                target = self.rules.get(text[begin:end])
                if target is not None:
                    out += text[at:begin], target
                    at = end
                    break
        return "".join([*out, text[at:]]) if at else text


class PieceTransducer(dict):
    """Compiled character table, pieces, byte fallback and blanks of one merge or weighted model file.

    As a dictionary it maps a stretch of text to its ids, as little-endian
    32-bit numbers; stretches are filled in on first use and dropped at a bound.
    """

    def __init__(self, path: str, bound: int = 1_000_000):
        super().__init__()
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            proto.ParseFromString(f.read())
        rules = proto.normalizer_spec
        kind = proto.trainer_spec.model_type
        if kind not in (WEIGHTS, MERGES) or not rules.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError(f"{path}: only merge and weighted models that mark the blank before a word can be compiled")
        if any(p.type not in (NORMAL, UNKNOWN, CONTROL, BYTE) for p in proto.pieces):
            raise ValueError(f"{path}: models with unused pieces or pieces set by the user cannot be compiled")
        table = SentencePieceNormalizer(model_file=path).decompile() if rules.precompiled_charsmap else []
        self.rewrite = Rewriter(dict(table)) if table else None
        self.single_blanks = rules.remove_extra_whitespaces
        self.weighted = kind == WEIGHTS
        self.prefix = MARK if rules.add_dummy_prefix else ""
        self.names = [p.piece for p in proto.pieces]
        self.cost = {p.piece: -p.score for p in proto.pieces if p.type == NORMAL}
        if not self.weighted and any(MARK in p.lstrip(MARK) for p in self.cost):
            raise ValueError(f"{path}: a piece reaches over the end of a word")
        # Reading on is worthwhile while the text begins some piece; -1 marks a beginning that is no piece itself.
        self.arcs = {p[:n]: -1 for p in self.cost for n in range(1, len(p))}
        self.arcs |= {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.longest = max(map(len, self.cost), default=1)
        self.price = [-p.score for p in proto.pieces]
        self.spelling = max(self.cost.values(), default=0.0) + UNKNOWN_PRICE
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        spelled = {i: bytes([b]) for b, i in self.byte_ids.items()}
        texts = [spelled.get(i, name.encode()) for i, name in enumerate(self.names)]
        self.sizes = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(texts), np.uint8)
        self.open: dict[int, bool] = {}
        self.bound = bound

    def _merged(self, text: str) -> list[str]:
        """Merge neighbours by rank, leftmost first, until no joint piece is left."""
        parts = list(text)
        while True:
            best = min(((self.cost[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.cost), default=None)
            if best is None:
                return parts
            parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]

    def _follows(self, last: int, piece: int) -> bool:
        """Whether the arc from ``last`` to ``piece`` is open; a negative ``last`` is the start or a spelled character."""
        pair = [self.names[i] for i in (last, piece) if i >= 0]
        if len(self.open) >= self.bound:
            self.open.clear()
        found = self.open[last << 32 | piece] = self._merged("".join(pair)) == pair
        return found

    def _merge_path(self, text: str) -> tuple[list[int], list[int]]:
        """(piece, beginning) of the arc into each position on the only path of finite cost."""
        n, longest, arc, known = len(text), self.longest, self.arcs.get, self.open.get
        last, came = [-1] * (n + 1), [-1] * (n + 1)
        for begin in range(n):
            before = last[begin] << 32
            for end in range(begin + 1, min(n, begin + longest) + 1):
                if came[end] >= 0:
                    continue
                piece = arc(text[begin:end])
                if piece is None:
                    break
                if piece >= 0:
                    fits = known(before | piece)
                    if self._follows(last[begin], piece) if fits is None else fits:
                        last[end], came[end] = piece, begin
            if came[begin + 1] < 0:
                # No piece ends behind this character, so it is spelled.
                came[begin + 1] = begin
        return last, came

    def _weighted_path(self, text: str) -> tuple[list[int], list[int]]:
        """(piece, beginning) of the cheapest arc into each position; a character without a piece has a price of its own."""
        n = len(text)
        last, came = [-1] * (n + 1), [-1] * (n + 1)
        # Costs are added in single precision, as the library does, so that equal paths end in the same choice.
        total, cost = array("f", [0.0]) * (n + 1), array("f", [0.0])
        for begin in range(n):
            arcs = [(begin + 1, -1, self.spelling)] if text[begin] not in self.cost else []
            for end in range(begin + 1, min(n, begin + self.longest) + 1):
                piece = self.arcs.get(text[begin:end])
                if piece is None:
                    break
                if piece >= 0:
                    arcs.append((end, piece, self.price[piece]))
            for end, piece, price in arcs:
                cost[0] = total[begin] + price
                if came[end] < 0 or cost[0] < total[end]:
                    last[end], came[end], total[end] = piece, begin, cost[0]
        return last, came

    def _shortest_path(self, text: str) -> list[int]:
        """Ids along the cheapest path, found by extending the state of each position in turn.

        Only ends within the longest piece are tried, so the time grows with
        the length of the text.
        """
        last, came = self._weighted_path(text) if self.weighted else self._merge_path(text)
        ids, end, spelled = [], len(text), False
        while end:
            piece, begin = last[end], came[end]
            if piece >= 0:
                ids.append(piece)
            elif self.byte_ids:
                ids += [self.byte_ids[b] for b in reversed(text[begin:end].encode())]
            elif not spelled:
                ids.append(self.unknown)
            end, spelled = begin, piece < 0
        return ids[::-1]

    def __missing__(self, stretch: str) -> bytes:
        ids = array("i", self._shortest_path(stretch)).tobytes()
        if len(stretch) <= 40:
            if len(self) >= self.bound:
                self.clear()
            self[stretch] = ids
        return ids

    def normal(self, text: str) -> str:
        """The text that the pieces spell: characters replaced by the table, and spare blanks dropped if the model does so."""
        if self.rewrite:
            text = self.rewrite(text)
        return BLANKS.sub(" ", text).lstrip(" ").rstrip(f" {MARK}") if self.single_blanks else text

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian 32-bit numbers."""
        given, text = text, self.normal(text)
        if not given or self.single_blanks and not text:
            return b""
        if self.weighted:  # whole, since the rounding of summed costs decides between equal paths
            return array("i", self._shortest_path(self.prefix + text.replace(" ", MARK))).tobytes()
        if "  " in text or MARK in text or text[:1] == " " or not self.prefix:
            stretches = STRETCH.findall(self.prefix + text.replace(" ", MARK))
        else:
            stretches = map(MARK.__add__, text.split(" "))
        return b"".join(map(self.__getitem__, stretches))

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that form no character become replacement characters."""
        sizes = self.sizes[ids]
        shift = self.starts[ids] - (np.cumsum(sizes) - sizes)
        text = self.letters[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes().decode(errors="replace")
        return text.removeprefix(self.prefix).replace(MARK, " ")


_compiled: dict[str, PieceTransducer] = {}


def transducer(path: str) -> PieceTransducer:
    """The transducer of this worker process, kept between tasks."""
    if path not in _compiled:
        _compiled[path] = PieceTransducer(path)
    return _compiled[path]


def piece_ids(docs: DataFrame, model_file: str, id_col: str = DOC_ID, text_col: str = TEXT) -> DataFrame:
    """(id, n_tokens, ids, round_trip) of every row.

    ``round_trip`` tells whether decoding gives back the text, as the model's
    own table rewrites it; it fails only for a text that itself holds the
    visible mark for blanks.  Null and empty
    texts have no ids.  Repeated rows and rows with a null id are encoded like
    any other, an empty table gives an empty result, and other columns are
    ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fst = transducer(model_file)
        for b in batches:
            for at in range(0, b.num_rows, 500):
                some = b.slice(at, 500)
                texts = some.column(1).to_pylist()
                ids = [np.frombuffer(fst.encode(t), "<i4") for t in texts]
                same = [fst.decode(i) == fst.normal(t) for i, t in zip(ids, texts)]
                sizes = np.array([len(i) for i in ids])
                ends = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(sizes), lists, pa.array(same)], names=["id", "n_tokens", "ids", "round_trip"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("body"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_tokens long, ids array<int>, round_trip boolean").withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with the 32,000-piece model and check that decoding restores them."""
    return piece_ids(landed(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
