"""Packing of token streams into fixed-length training sequences, in document order.

Each task reads its documents in order as one stream and chooses the cuts that minimise padding plus
penalties for cutting documents. The only padding that doesn't come from this choice is in the last
sequence of each task.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tokens import byte_encoder
from tillsight.llm.words import slices

STREAM_TOKENS = 1 << 19
SENTENCE_PENALTY = 2
WORD_PENALTY = 8
LONG_SENTENCE = 64


def sentence_ends(path: str) -> np.ndarray:
    """For each token id, whether a sentence can end after it."""
    tokens = byte_encoder(path).tokens
    ends = np.zeros(max(tokens) + 1, bool)
    ends[[i for i, t in tokens.items() if b"\n" in t or t.endswith((b".", b"!", b"?"))]] = True
    return ends


def choose_cuts(places: np.ndarray, penalties: np.ndarray, size: int, final: bool) -> list[int]:
    """Cut places, first to last, with the least sum of padding and penalties.

    ``places`` are sorted, start at 0, end at the stream's end and lie at most ``size`` apart. Unless
    ``final``, what follows the last cut is left for later and costs nothing. The best predecessor of a
    place is the smallest of ``cost + place`` in the window before it, kept at the head of a monotone queue.
    """
    place, penalty = places.tolist(), penalties.tolist()
    cost, back, level = [0] * len(place), [0] * len(place), [0] * len(place)
    queue = deque([0])
    for j in range(1, len(place)):
        at = place[j]
        while place[queue[0]] < at - size:
            queue.popleft()
        back[j] = queue[0]
        level[j] = value = level[queue[0]] + size + penalty[j]
        cost[j] = value - at
        while queue and level[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    last = len(place) - 1
    if not final:
        last = min(range(int(np.searchsorted(places, place[-1] - size)), len(place)), key=cost.__getitem__)
    cuts = [last]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return [place[c] for c in reversed(cuts)]


class Stream:
    """Documents not packed yet: per part its id, its tokens, how many came before them, and the total."""

    def __init__(self, size: int, ends: np.ndarray, first_sequence: int):
        self.size, self.ends, self.sequence = size, ends, first_sequence
        self.parts: list[tuple[object, np.ndarray, int, int]] = []
        self.tokens = 0

    def add(self, doc: object, ids: np.ndarray) -> None:
        self.parts.append((doc, ids, 0, len(ids)))
        self.tokens += len(ids)

    def pack(self, final: bool) -> list[tuple]:
        """Pieces of the sequences that are settled; the rest stays in the stream."""
        if not self.tokens:
            return []
        ids = np.concatenate([p[1] for p in self.parts])
        border = np.cumsum([0, *(len(p[1]) for p in self.parts)])
        cuts = self._cuts(ids, border, final)
        settled = cuts[-1]
        edges = np.union1d(border[border < settled], cuts)
        part = np.searchsorted(border, edges[:-1], "right") - 1
        window = np.searchsorted(cuts, edges[:-1], "right") - 1
        raw, rows = ids.astype("<u4", copy=False).tobytes(), []
        for a, b, k, w in zip(edges[:-1].tolist(), edges[1:].tolist(), part.tolist(), window.tolist(), strict=True):
            doc, _, before, total = self.parts[k]
            rows.append((doc, before + a - int(border[k]), b - a, total, self.sequence + w, a - cuts[w], raw[4 * a:4 * b]))
        self.sequence += len(cuts) - 1
        k = int(np.searchsorted(border, settled, "right")) - 1
        rest = self.parts[k:]
        if rest and (skip := settled - int(border[k])):
            doc, own, before, total = rest[0]
            rest[0] = (doc, own[skip:], before + skip, total)
        self.parts, self.tokens = rest, len(ids) - settled
        return rows

    def _cuts(self, ids: np.ndarray, border: np.ndarray, final: bool) -> list[int]:
        places = np.union1d(border, np.flatnonzero(self.ends[ids]) + 1)
        step = min(LONG_SENTENCE, self.size) // 2 or 1
        wide = np.flatnonzero(np.diff(places) > min(LONG_SENTENCE, self.size))
        between = [np.arange(places[i] + step, places[i + 1], step) for i in wide]
        inner = np.concatenate(between) if between else np.zeros(0, places.dtype)
        penalties = np.concatenate([np.where(np.isin(places, border), 0, SENTENCE_PENALTY), np.full(len(inner), WORD_PENALTY)])
        places = np.concatenate([places, inner])
        order = np.argsort(places, kind="stable")
        return choose_cuts(places[order], penalties[order], self.size, final)


def pack_documents(docs: DataFrame, path: str, size: int = 2048, end_id: int = 1, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack every document's tokens, then ``end_id``, into sequences of at most ``size`` tokens.

    One row per piece: the document's id, ``start`` (its tokens before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence) and ``token_ids`` (little-endian
    unsigned 32-bit integers). Documents are cut at their ends where possible, else at sentence ends, else
    inside long sentences. Null counts as the empty text, which gives one piece with ``end_id`` alone.
    Repeated rows are packed each. Other columns are ignored; an empty table gives no rows. Order is that
    of the table's partitions, so nothing is shuffled.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(path)
        stream = Stream(size, sentence_ends(path), TaskContext.get().partitionId() << 33)
        end = np.array([end_id], np.uint32)

        def rows(final: bool) -> pa.RecordBatch:
            found = list(zip(*stream.pack(final), strict=True)) or [[]] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(found, schema, strict=True)], schema=schema)

        schema = pa.schema([(id_col, pa.int64())])
        for batch in batches:
            numbers = ("start", "length", "doc_tokens", "sequence_id", "offset")
            schema = pa.schema([(id_col, batch.schema.field(0).type), *((n, pa.int64()) for n in numbers), ("token_ids", pa.binary())])
            for start, stop in slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    stream.add(doc, np.concatenate([*map(encoder.encode, encoder.parts(text)), end]))
                    if stream.tokens >= STREAM_TOKENS:
                        yield rows(final=False)
        if stream.tokens:
            yield rows(final=True)

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(pack, f"`{id_col}` {kind}, start long, length long, doc_tokens long, sequence_id long, "
                                   "offset long, token_ids binary")
