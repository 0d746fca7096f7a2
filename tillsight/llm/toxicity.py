"""Toxicity by multiple-instance learning.

Only whole documents have labels. Each sentence gets a score from its words and their beginnings, and a document is toxic unless
all of its sentences are clean (noisy-or). Training adjusts the word weights so that this agrees with the
documents' labels, after which the sentence scores tell where a document is toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.texts import whole_text
from tillsight.llm.words import PUNCTUATION, slices, split_words, text_bytes
from tillsight.session import cut_lineage

WEIGHTS = 1 << 18
HEAD_BYTES = 4
UNLEARNT = -50
MOST_QUIET = 0.05
FIT_DOCUMENTS = 20_000
_STOP = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


def sentences(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, object]:
    """Two features and the sentence of every word, the row of every sentence, and the words themselves."""
    words = split_words(column, lower=True, breaks=PUNCTUATION, head_bytes=HEAD_BYTES)
    n = len(words.start)
    opens = np.zeros(n, bool)
    first = words.first[:-1]
    opens[first[first < n]] = True
    after = np.append(words.data, ord("\n"))[words.end]
    opens[1:] |= _STOP[after[:-1]]
    rows = words.rows()
    features = np.stack([words.hash, words.head], axis=1) % np.uint64(WEIGHTS)
    return features.astype(np.int32), np.cumsum(opens) - 1, rows[opens], words


def noisy_or(logits: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """1 - the product of (1 - sigmoid(logit)) over each row's sentences, from their sum of logarithms."""
    return np.bincount(rows, np.logaddexp(0, logits), n)


def fit(features: np.ndarray, sentence: np.ndarray, rows: np.ndarray, label: np.ndarray, n_features: int,
        steps: int = 60, rate: float = 0.3, penalty: float = 2e-4) -> np.ndarray:
    """Weights by Adam on the mean log loss; the last weight is the bias of a sentence.

    ``features`` and ``sentence`` have a value per use of a feature, ``rows`` one per sentence and ``label`` one per document.
    """
    weights = np.zeros(n_features + 1)
    weights[-1] = -5
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        logits = np.bincount(sentence, weights[features], len(rows)) + weights[-1]
        clean = noisy_or(logits, rows, len(label))
        pull = np.where(label == 1, 1 / np.expm1(np.clip(clean, 1e-6, 500)), -1.0)[rows] / (1 + np.exp(-np.clip(logits, -50, 50)))
        slope = -np.append(np.bincount(features, pull[sentence], n_features), pull.sum()) / len(label)
        slope[:-1] += penalty * np.tanh(weights[:-1] * 20)
        first += 0.1 * (slope - first)
        second += 0.01 * (slope ** 2 - second)
        weights -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-7)
    return weights


def telling(texts: DataFrame, least: int = 3) -> np.ndarray:
    """Features of at least ``least`` toxic documents that are more than twice as frequent in toxic as in clean ones.

    A sentence is clean unless something speaks against it, so no others take part.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                features, sentence, rows, _ = sentences(part.column(1))
                label = part.column(2).to_numpy(zero_copy_only=False)
                pair = np.unique(features.astype(np.int64) * len(label) + rows[sentence][:, None])
                feature, toxic = np.unique(pair // len(label), return_inverse=True)
                toxic = np.bincount(toxic, label[pair % len(label)], len(feature)).astype(np.int64)
                every = np.diff(np.searchsorted(pair // len(label), np.append(feature, WEIGHTS)))
                yield pa.RecordBatch.from_arrays([*map(pa.array, (feature, toxic, every))], ["feature", "toxic", "uses"])

    n_toxic, n_all = texts.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("label")).first()
    counts = texts.select("id", "text", "label").mapInArrow(count, "feature long, toxic long, uses long")
    sums = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses"))
    frequent = F.col("toxic") * (n_all - n_toxic) > 2 * n_toxic * (F.col("uses") - F.col("toxic"))
    found = sums.where((F.col("toxic") >= least) & frequent).select("feature")
    return np.sort(np.array([r[0] for r in found.collect()], np.int64))


def train(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> np.ndarray:
    """Fit on a repeatable sample of at most ``fit_documents`` labelled documents.

    Rows without an id or label take no part. If the labels tell no words apart, or there are none, every text scores near 0.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    known = known.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(fit_documents)
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).join(F.broadcast(known), "id")
    texts = cut_lineage(texts)
    chosen = telling(texts)
    place = np.full(WEIGHTS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                features, sentence, rows, _ = sentences(part.column(1))
                used = place[features].ravel()
                of = np.repeat(sentence, features.shape[1])[used >= 0]
                yield pa.RecordBatch.from_arrays([pa.array([x.astype("<i4").tobytes()]) for x in (
                    used[used >= 0], of, rows, part.column(2).to_numpy(zero_copy_only=False))], ["a", "b", "c", "d"])

    columns: list[list[np.ndarray]] = [[np.zeros(0, np.int32)] for _ in range(4)]
    n_sentences = n_rows = 0
    for part in texts.select("id", "text", "label").mapInArrow(encode, "a binary, b binary, c binary, d binary").collect():
        used, sentence, rows, label = (np.frombuffer(bytes(x), "<i4") for x in part)
        for column, value in zip(columns, (used, sentence + n_sentences, rows + n_rows, label), strict=True):
            column.append(value)
        n_sentences, n_rows = n_sentences + len(rows), n_rows + len(label)
    out = np.zeros(WEIGHTS + 1, np.float32)
    out[-1] = UNLEARNT
    if len(chosen):
        out[np.append(chosen, WEIGHTS)] = fit(*(np.concatenate(c) for c in columns), len(chosen))
    return out


def score(docs: DataFrame, weights: np.ndarray, threshold: float = 0.3, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Score every whole text: its id, ``score``, ``toxic``, and where the worst sentence is.

    ``sentence_start`` and ``sentence_end`` are byte offsets in the UTF-8 text, and ``sentence_score`` is that
    sentence's own. Null counts as the empty text; texts without words score 0 and have no sentence. Repeated
    rows are scored each. Other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)
    names = [id_col, "score", "toxic", "sentence_start", "sentence_end", "sentence_score"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([part.column(0), *judged(part.column(1), model.value, threshold)], names)

    source = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(judge, f"`{id_col}` {kind}, score double, toxic boolean, sentence_start long, "
                                    "sentence_end long, sentence_score double")


def evidence(logits: np.ndarray, bias: float, rows: np.ndarray, n: int) -> np.ndarray:
    """``noisy_or``, but what every sentence has from the bias alone adds up to MOST_QUIET at most, however long the text is."""
    every, quiet = np.logaddexp(0, logits), np.logaddexp(0, bias)
    return np.bincount(rows, np.maximum(every - quiet, 0), n) + np.minimum(np.bincount(rows, np.minimum(every, quiet), n), MOST_QUIET)


def judged(column: pa.Array, weights: np.ndarray, threshold: float) -> list[pa.Array]:
    """The columns of ``score`` for some texts."""
    features, sentence, rows, words = sentences(column)
    n = len(column)
    logits = np.bincount(sentence, weights[features].sum(axis=1), len(rows)) + weights[-1]
    value = -np.expm1(-evidence(logits, float(weights[-1]), rows, n))
    order = np.lexsort((-logits, rows))
    best = order[np.searchsorted(rows[order], np.flatnonzero(np.bincount(rows, minlength=n)))] if len(rows) else order
    has = np.zeros(n, bool)
    has[rows[best]] = True
    opens = np.flatnonzero(np.diff(sentence, prepend=-1))
    closes = np.append(opens[1:], len(sentence)) - 1
    origin = text_bytes(column)[1][:-1]

    def spread(values: np.ndarray, kind: pa.DataType) -> pa.Array:
        out = np.zeros(n, values.dtype)
        out[rows[best]] = values
        return pa.array(out, kind, mask=~has)

    at = origin[rows[best]]
    return [pa.array(value), pa.array(value >= threshold), spread(words.start[opens[best]] - at, pa.int64()),
            spread(words.end[closes[best]] - at, pa.int64()), spread(1 / (1 + np.exp(-logits[best])), pa.float64())]


def clean(docs: DataFrame, weights: np.ndarray, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose texts score below ``threshold``."""
    model = docs.sparkSession.sparkContext.broadcast(weights)
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(place)):
                part = batch.slice(start, stop - start)
                yield part.filter(pc.invert(judged(part.column(place), model.value, threshold)[1]))

    return docs.mapInArrow(keep, docs.schema)
