"""SentencePiece encoding and decoding, sharing the work of words with a common beginning.

Each block of text is cut into marked words (a word with the space before it).  The distinct
words are sorted, which is a depth-first walk of their trie, and a forward table holds the
last piece of the best segmentation of every prefix.  The next word keeps the table's part
for the letters it has in common with this one.

The model files are byte-pair models, where "best" is what the merges, applied in order of
score, arrive at, not the highest sum of scores.  The forward step therefore extends a prefix
by the one piece that the merges leave standing next to the piece before it.  The ids equal
those of the SentencePiece library.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.tables import read
from meterline.llm.words import text_batches

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Words whose pieces a task remembers between blocks.
REMEMBERED = 300_000

# No piece holds a line feed, or a space mark after another character, so merges never cross these cuts.
_WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


class PieceModel:
    """Pieces and scores of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        self.names = [model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {self.names[i]: i for i in plain}
        self.score = {self.names[i]: model.get_score(i) for i in plain}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.texts = np.full(len(self.names) + 1, b"", object)
        for name, i in self.ids.items():
            self.texts[i] = name.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            self.texts[i] = bytes([b])
        self.packed = {name: i.to_bytes(4, "little") for name, i in self.ids.items()}
        self.order = {name: i for i, name in enumerate(sorted(self.score, key=lambda x: -self.score[x]))}
        self._halves: dict[str, tuple[str, str] | None] = {}
        self._neighbours: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of ``text`` by merging neighbours, the best score first and the leftmost on ties."""
        parts, right, left = list(text), list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and right[i] < len(parts) and (both := parts[i] + parts[right[i]]) in self.score:
                heapq.heappush(queue, (-self.score[both], i, both))

        for i in range(len(parts)):
            offer(i)
        while queue:
            _, i, both = heapq.heappop(queue)
            j = right[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != both:
                continue
            parts[i], parts[j], right[i] = both, "", right[j]
            if right[i] < len(parts):
                left[right[i]] = i
            offer(left[i])
            offer(i)
        return [p for p in parts if p]

    def halves(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes ``piece``; none if the merges never make it."""
        if piece not in self._halves:
            cuts = [(piece[:i], piece[i:]) for i in range(1, len(piece))]
            made = [(x, y) for x, y in cuts if self.merge(x) == [x] and self.merge(y) == [y]]
            made = made if self.merge(piece) == [piece] else []
            self._halves[piece] = next((pair for pair in made if self._meet(*pair, self.order[piece])), None)
        return self._halves[piece]

    def _meet(self, before: str, piece: str, until: float) -> bool:
        """Whether both pieces come to be, side by side, by merges earlier than ``until``."""
        late = len(self.order)
        while True:
            both = self.order.get(before + piece, late)
            if both < until:
                return False
            first = self.order.get(before, -1) if len(before) > 1 else -1
            second = self.order.get(piece, -1) if len(piece) > 1 else -1
            if first < 0 and second < 0:
                return True
            # Undo the later merge: its inner half is what stood at the border before.
            if first > second:
                until, before = first, self.halves(before)[1]
            else:
                until, piece = second + 1, self.halves(piece)[0]

    def stands(self, before: str, piece: str) -> bool:
        """Whether the merges leave ``piece`` whole after the piece ``before`` ('' at the start)."""
        known = self._neighbours.get((before, piece))
        if known is None:
            known = len(piece) == 1 or self.halves(piece) is not None
            known = known and (not before or self._meet(before, piece, len(self.order)))
            self._neighbours[before, piece] = known
        return known

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word as little-endian 32-bit integers."""
        out: dict[str, bytes] = {}
        ids, neighbours = self.ids, self._neighbours
        last, done = [""], ""
        for word in sorted(words):
            if word.startswith(SPACE * 2):
                out[word] = self._ids(self.merge(word))
                continue
            keep = 0
            for x, y in zip(word, done):
                if x != y:
                    break
                keep += 1
            del last[keep + 1 :]
            for end in range(keep + 1, len(word) + 1):
                start = end - 1
                piece = word[start]
                while True:
                    if piece in ids or start == end - 1:
                        pair = last[start], piece
                        stands = neighbours.get(pair)
                        if stands or stands is None and self.stands(*pair):
                            last.append(piece)
                            break
                    start -= 1
                    piece = word[start:end]
            done, found, end = word, [], len(word)
            while end:
                found.append(last[end])
                end -= len(last[end])
            out[word] = self._ids(found[::-1])
        return out

    def _ids(self, pieces: list[str]) -> bytes:
        try:
            return b"".join(map(self.packed.__getitem__, pieces))
        except KeyError:  # a character outside the vocabulary
            for piece in pieces:
                if piece not in self.packed:
                    own = (self.bytes[b] for b in piece.encode("utf-8", "surrogatepass"))
                    self.packed[piece] = b"".join(i.to_bytes(4, "little") for i in own)
            return b"".join(map(self.packed.__getitem__, pieces))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; control pieces and ids outside the model give nothing."""
        ids = np.where((ids < 0) | (ids >= len(self.names)), len(self.names), ids)
        return b"".join(self.texts[ids]).removeprefix(b" ").decode("utf-8", "replace")


def _models(path: str, held: dict[str, PieceModel] = {}) -> PieceModel:
    if path not in held:
        held[path] = PieceModel(path)
    return held[path]


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``ids``, the pieces of the whole text, and ``restored`` in place of ``text``.

    ``restored`` tells whether decoding gives the text back, where a space mark (U+2581)
    counts as a space.  An empty text has no pieces; a missing one has null in both
    columns.  Columns already named like them are replaced.  ``model_path`` is a file that
    every machine has.
    """
    kept = [c for c in docs.columns if c not in ("text", "ids", "restored")]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = _models(model_path), {}
        for part in text_batches(batches):
            texts = part.column("text").to_pylist()
            marked = [t.replace(" ", SPACE) if t else "" for t in texts]
            words = [_WORDS.findall(SPACE + t) if t else [] for t in marked]
            if len(known) > REMEMBERED:
                known = {}
            known |= model.encode_words(list(set().union(*words).difference(known)))
            encoded = [np.frombuffer(b"".join(map(known.__getitem__, ws)), "<i4") for ws in words]
            ends = np.concatenate(([0], np.cumsum([len(x) for x in encoded]))).astype(np.int32)
            missing = pa.array([t is None for t in texts])
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(encoded)), mask=missing)
            same = [None if t is None else model.decode(x) == t.replace(SPACE, " ") for t, x in zip(texts, encoded)]
            yield pa.record_batch(
                [*(part.column(c) for c in kept), ids, pa.array(same, pa.bool_())], [*kept, "ids", "restored"]
            )

    new = {"ids": F.lit(None).cast("array<int>"), "restored": F.lit(None).cast("boolean")}
    return docs.mapInArrow(pieces, docs.select(*kept).withColumns(new).schema)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with ``text``, decoded from ``ids``, in place of ``ids``; null where they are."""
    kept = [c for c in encoded.columns if c not in ("text", "ids")]

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _models(model_path)
        for batch in batches:
            found = [model.decode(x.values.to_numpy()) if x.is_valid else None for x in batch.column("ids")]
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(found, pa.string())], [*kept, "text"])

    return encoded.mapInArrow(texts, encoded.select(*kept).withColumn("text", F.lit(None).cast("string")).schema)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of every document of the corpus, and whether decoding them gives its text back.

    The model is read from the folder that the environment variable TOKENIZER_DIR names.
    """
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
