"""Secret scan: fixed patterns, and a linear-chain conditional random field that learns from what they find.

The field tags every token as outside a secret, as its begin or as inside it, from the token's shape, the words around it and
the kind of file. It thus also finds secrets that look and stand like known ones but fit no pattern.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.texts import whole_text
from tillsight.llm.words import mix, slices, split_words, text_bytes

# Kind, pattern, the group that is the secret itself, and its least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
LIKELY = r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{14}|[0-9a-f]{16}"
LONG_HEX = re.compile(r"[0-9a-f]{16}")
TAGGED = "tagged"
WEIGHTS = 1 << 18
CHUNK = 32
FIT_DOCUMENTS = 2_000
BREAKS = np.array([b < 0x80 and not (chr(b).isalnum() or chr(b) in "+/_-") for b in range(256)])
OUTSIDE, BEGIN, INSIDE = range(3)


def pattern_spans(text: str) -> list[tuple[int, int, str, int]]:
    """Start, end, kind and start of the secret itself of every match, by start, then in the order of the kinds."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        if kind == "hex" and not LONG_HEX.search(text):
            continue
        found += [(m.start(), order, m.end(), kind, m.start(group)) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(start, end, kind, value) for start, _, end, kind, value in sorted(found)]


def token_features(column: pa.Array) -> tuple[np.ndarray, object]:
    """Features of every token of every row (a column for each sort of feature), and the tokens themselves."""
    words = split_words(column, lower=True, breaks=BREAKS)
    data, start, end, rows = text_bytes(column)[0], words.start, words.end, words.rows()
    n, length = len(start), end - start

    def share(kind: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(kind)]
        return (total[end] - total[start]) * 4 // np.maximum(length, 1)

    digit, upper = (data >= 48) & (data <= 57), (data >= 65) & (data <= 90)
    letter = upper | (data >= 97) & (data <= 122)
    change = np.r_[False, (digit[1:] != digit[:-1]) | (upper[1:] != upper[:-1])] if len(data) else digit
    shape = np.zeros(n, np.uint64)
    for part in (np.minimum(length, 48) // 4, share(digit), share(upper), share(letter), share(change)):
        shape = shape * np.uint64(16) + part.astype(np.uint64)
    marks = np.r_[0, np.cumsum(BREAKS[data] & (data > 32))]
    border = words.offsets
    of_file = (marks[border[1:]] - marks[border[:-1]]) * 20 // np.maximum(np.diff(border), 1)
    mark = np.append(data, 0)[np.maximum(start - 1, 0)]

    def beside(values: np.ndarray, step: int) -> np.ndarray:
        """The value ``step`` tokens on, or 0 beyond the row."""
        at = np.arange(n) + step
        there = (at >= 0) & (at < n)
        there[there] &= rows[at[there]] == rows[there]
        return np.where(there, values[np.where(there, at, 0)] if n else values, np.uint64(0))

    sorts = [words.hash, beside(words.hash, -1), beside(words.hash, -2), beside(words.hash, 1), shape,
             shape * np.uint64(64) + np.minimum(of_file, 63).astype(np.uint64)[rows], mark.astype(np.uint64)]
    features = [mix(s + np.uint64(k << 56)) % np.uint64(WEIGHTS) for k, s in enumerate(sorts)]
    return np.stack(features, axis=1).astype(np.int32), words


def best_tags(scores: np.ndarray, opens: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Viterbi's best tag of every token; ``opens`` marks the first token of a row.

    A token whose score for OUTSIDE leads by more than two transitions can return is outside on every best path.
    Only the runs between such tokens are left, and they are decoded side by side.
    """
    tags = np.zeros(len(scores), np.int8)
    unsure = scores[:, 1:].max(axis=1, initial=-np.inf) - scores[:, 0] >= -2 * np.ptp(moves)
    at = np.flatnonzero(unsure)
    if not len(at):
        return tags
    first = np.flatnonzero((np.diff(at, prepend=-2) > 1) | opens[at])
    size = np.diff(np.r_[first, len(at)])
    order = np.argsort(-size, kind="stable")
    start, size = at[first[order]], size[order]
    best, back = moves[OUTSIDE] + scores[start], []
    for step in range(1, int(size[0])):
        live = int(np.searchsorted(-size, -step))
        ways = best[:live, :, None] + moves
        back.append(ways.argmax(axis=1))
        best[:live] = ways.max(axis=1) + scores[start[:live] + step]
    after = start + size
    goes_on = (after < len(scores)) & ~np.append(opens, True)[after]
    tag = (best + np.where(goes_on[:, None], moves[:, OUTSIDE], 0)).argmax(axis=1)
    for step in range(int(size[0]) - 1, -1, -1):
        live = int(np.searchsorted(-size, -step))
        tags[start[:live] + step] = tag[:live]
        if step:
            tag[:live] = back[step - 1][np.arange(live), tag[:live]]
    return tags


def fit(features: np.ndarray, tags: np.ndarray, real: np.ndarray, steps: int = 60, rate: float = 0.2,
        penalty: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and transitions that make the given tags likely, by Adam on the field's own log-likelihood.

    ``tags`` and ``real`` (false for padding) have a row per chunk of tokens.
    """
    n, size = tags.shape
    known, used = np.unique(features, return_inverse=True)
    used = used.reshape(n * size, -1)
    flat = [np.zeros((len(known), 3)), np.zeros((3, 3))]
    flat[0][:, OUTSIDE] = 0.1
    first, second = [np.zeros_like(x) for x in flat], [np.zeros_like(x) for x in flat]
    truth = np.eye(3)[tags] * real[..., None]
    for step in range(1, steps + 1):
        weights, moves = flat
        scores = weights[used].sum(axis=1).reshape(n, size, 3) * real[..., None]
        # Forward and backward shares, scaled at every place.
        e, m = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(moves)
        ahead, behind = np.zeros_like(e), np.ones_like(e)
        ahead[:, 0] = e[:, 0] * m[OUTSIDE]
        for t in range(size):
            if t:
                ahead[:, t] = (ahead[:, t - 1] @ m) * e[:, t]
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(size - 2, -1, -1):
            behind[:, t] = (behind[:, t + 1] * e[:, t + 1]) @ m.T
            behind[:, t] /= behind[:, t].sum(axis=1, keepdims=True)
        share = ahead * behind
        share = share / share.sum(axis=2, keepdims=True) * real[..., None]
        both = ahead[:, :-1, :, None] * m * (behind[:, 1:] * e[:, 1:])[:, :, None, :]
        both = both / both.sum(axis=(2, 3), keepdims=True) * real[:, 1:, None, None]
        miss = (share - truth).reshape(-1, 3)
        slope = [np.stack([np.bincount(used.ravel(), np.repeat(miss[:, k], used.shape[1]), len(known)) for k in range(3)], axis=1) / n,
                 (both.sum(axis=(0, 1)) - np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])) / n]
        slope[0] += penalty * weights
        for k in range(2):
            first[k] += 0.1 * (slope[k] - first[k])
            second[k] += 0.01 * (slope[k] ** 2 - second[k])
            flat[k] -= rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-7)
    out = np.zeros((WEIGHTS, 3), np.float32)
    out[:, OUTSIDE] = 0.1
    out[known] = flat[0]
    return out, flat[1]


def places(column: pa.Array) -> np.ndarray:
    """For every byte of the column's texts, how many characters begin before it."""
    data = text_bytes(column)[0]
    return np.r_[0, np.cumsum((data & 0xC0) != 0x80)]


def examples(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunks of tokens with the tags that the patterns give them: all with a secret, and every eighth other."""
    features, words = token_features(column)
    character, tags, rows = places(column), np.zeros(len(features), np.int64), words.rows()
    for r, text in enumerate(column.to_pylist()):
        a, b = words.first[r], words.first[r + 1]
        at = character[words.start[a:b]] - character[words.offsets[r]]
        for _, end, _, value in pattern_spans(text):
            i, j = a + np.searchsorted(at, [value, end])
            tags[i:j] = INSIDE
            tags[i:min(i + 1, j)] = BEGIN
    within = np.arange(len(rows)) - words.first[rows]
    chunk = np.cumsum(within % CHUNK == 0) - 1
    n = int(chunk[-1]) + 1 if len(chunk) else 0
    place = chunk * CHUNK + within % CHUNK
    f, t, real = np.zeros((n * CHUNK, features.shape[1]), np.int32), np.zeros(n * CHUNK, np.int32), np.zeros(n * CHUNK, np.int32)
    f[place], t[place], real[place] = features, tags, 1
    wanted = (t.reshape(n, CHUNK).any(axis=1)) | (np.arange(n) % 8 == 0)
    return tuple(x.reshape(n, CHUNK, -1)[wanted] for x in (f, t, real))


def train(docs: DataFrame, fit_documents: int = FIT_DOCUMENTS, id_col: str = "doc_id",
          text_col: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Fit on at most ``fit_documents`` documents in which the patterns may match and as many others, chosen by a hash."""
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    marked = texts.select("id", F.col("text").rlike(LIKELY).alias("likely")).dropna()
    chosen = [marked.where(F.col("likely") == side).orderBy(F.xxhash64("id"), "id").limit(fit_documents) for side in (True, False)]
    chosen = chosen[0].union(chosen[1]).select("id").distinct()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                parts = examples(batch.column(1).slice(start, stop - start))
                yield pa.RecordBatch.from_arrays([pa.array([p.astype("<i4").tobytes()]) for p in parts], ["a", "b", "c"])

    rows = texts.join(F.broadcast(chosen), "id", "left_semi").select("id", "text").mapInArrow(encode, "a binary, b binary, c binary").collect()
    features, tags, real = (np.concatenate([np.zeros(0, "<i4"), *(np.frombuffer(bytes(r[k]), "<i4") for r in rows)]) for k in range(3))
    if not len(tags):
        return np.tile(np.float32([1, 0, 0]), (WEIGHTS, 1)), np.zeros((3, 3))
    tags = tags.reshape(-1, CHUNK).astype(np.int64)
    return fit(features.astype(np.int64), tags, real.reshape(-1, CHUNK).astype(bool))


def tagged_spans(column: pa.Array, weights: np.ndarray, moves: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """By row, the secrets that the field finds, as places of characters."""
    features, words = token_features(column)
    scores = np.zeros((len(features), 3))
    for k in range(features.shape[1]):
        scores += weights[features[:, k]]
    opens = np.zeros(len(scores) + 1, bool)
    opens[words.first] = True
    tags = best_tags(scores, opens[:-1], moves)
    begin = np.flatnonzero((tags == BEGIN) | (tags == INSIDE) & ((np.r_[OUTSIDE, tags[:-1]] == OUTSIDE) | opens[:-1]))
    if not len(begin):
        return {}
    stops = np.flatnonzero(np.r_[(tags != INSIDE) | opens[:-1], True])
    last = stops[np.searchsorted(stops, begin, "right")] - 1
    character, rows = places(column), words.rows()[begin]
    origin = character[words.offsets[rows]]
    out: dict[int, list[tuple[int, int]]] = {}
    for r, a, b in zip(rows.tolist(), (character[words.start[begin]] - origin).tolist(), (character[words.end[last]] - origin).tolist(), strict=True):
        out.setdefault(r, []).append((a, b))
    return out


def find_secrets(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All secrets of every whole text.

    One row per row of ``docs``: its id and ``secrets``, an array of ``kind``, ``start`` and ``end`` (characters,
    end exclusive) by start, then kind. Kinds ``assign``, ``access`` and ``hex`` are whole matches of the fixed
    patterns; ``tagged`` ones come from the model alone and overlap no other. Null counts as the empty text, which
    has none. Repeated rows are scanned each. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                tagged = tagged_spans(part.column(1), *shared.value)
                found = []
                for r, text in enumerate(part.column(1).to_pylist()):
                    spans = [(a, b, k) for a, b, k, _ in pattern_spans(text)]
                    new = [(a, b, TAGGED) for a, b in tagged.get(r, ()) if not any(a < d and c < b for c, d, _ in spans)]
                    ordered = sorted(spans + new, key=lambda s: s[0]) if new else spans
                    found.append([{"kind": k, "start": a, "end": b} for a, b, k in ordered])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, kind)], [id_col, "secrets"])

    source = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    return source.mapInArrow(scan, f"`{id_col}` {source.schema['id'].dataType.simpleString()}, "
                                   "secrets array<struct<kind: string, start: long, end: long>>")
