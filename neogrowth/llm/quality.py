"""A document quality filter trained by co-training.

Two classifiers see different sides of a document: the words of its text, and its page
metadata (source, language, size and layout).  Each is first trained on labelled documents; then,
over a few rounds, both score all unlabelled documents, and each learns from those that the other one is
sure of.  Both scores are calibrated on held-out labels and combined into one.

Spark finds the features that tell good documents from poor ones.  The driver fits weights for these
alone, on a bounded number of documents, so its memory depends neither on the corpus nor on long texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from neogrowth.llm.tables import cut, free_name, written

BUCKETS = 1 << 20
# Bytes of text that are hashed at once.
SEGMENT = 1 << 20
# Bytes of a word whose start counts as a feature too: inflected and compound words share it.
STEMS = (4, 5, 6, 7)
WORD = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
ROUNDS = 2
# One labelled document in so many is held out for the calibration.
HELD_OUT = 5
# A view passes on the labels that it gives at least this probability.
SURE = 0.98
# Standard errors from the average at which a feature counts.
TELLING = 5.0
# Standard errors among the labelled documents from which on a feature takes part in the exchange.
PROMISING = 2.0
# Documents below this probability of being fit for training are rejected.
KEEP_FROM = 0.5

# The buckets of the text's size in words, which always count: a short text has few words to speak for it.
SIZES = [xxh32_intdigest(b"words=%d" % i) % BUCKETS for i in range(8)]


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of unsigned 64-bit numbers."""
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def word_features(said: bytes) -> tuple[np.ndarray, int, int]:
    """Hash buckets of the words of ``said``, which ends them by spaces, and of their beginnings; the number of words and of repeats.

    A word is known by its length and its first and last eight bytes.
    """
    data = np.frombuffer(b" " * 8 + said + b" " * 8, np.uint8)
    inside = data != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    length = ends - starts
    kept = np.uint64(2**64 - 1) >> (8 * (8 - np.minimum(length, 8))).astype(np.uint64)
    first, last = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
    for i in range(8):
        first |= data[starts + i].astype(np.uint64) << np.uint64(8 * i)
        last |= data[ends - 8 + i].astype(np.uint64) << np.uint64(8 * i)
    first &= kept
    last[length <= 8] = 0
    words = _mixed(first ^ _mixed(last + length.astype(np.uint64)))
    parts = [_mixed((first[length > n] & np.uint64((1 << 8 * n) - 1)) + np.uint64(n << 56)) for n in STEMS]
    return np.unique(np.concatenate([words, *parts]) >> np.uint64(44)), len(words), int(np.count_nonzero(words[1:] == words[:-1]))


def text_features(text: bytes) -> np.ndarray:
    """Hash buckets of the distinct lower-cased words, of their beginnings, and of how often a word repeats the one before."""
    said, start, found, words, repeats = text.lower().translate(WORD), 0, [], 0, 0
    while start < len(said):
        end = said.find(b" ", start + SEGMENT)
        part, n, again = word_features(said[start : end if end >= 0 else None])
        start, words, repeats = end if end >= 0 else len(said), words + n, repeats + again
        found.append(part)
    named = [xxh32_intdigest(b"repeats=%d" % (10 * repeats // (words + 1))) % BUCKETS, SIZES[min(7, words.bit_length())]]
    return np.unique(np.concatenate([*found, np.array(named, np.uint64)])).astype(np.uint32)


def page_features(text: bytes, lang: str | None, source: str | None) -> np.ndarray:
    """Hash buckets of the page's metadata: source, language, and rounded figures of size and layout."""
    size = len(text) + 1
    letters = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper, lower, digits = letters[65:91].sum(), letters[97:123].sum(), letters[48:58].sum()
    marks = letters[33:48].sum() + letters[58:65].sum() + letters[91:97].sum() + letters[123:127].sum()
    spaces = letters[32] + 1
    codes = np.frombuffer(text, np.uint8)
    doubled = np.bincount(codes[1:][codes[1:] == codes[:-1]], minlength=256)[33:48].sum()
    figures = {
        "source": source,
        "lang": lang,
        "size": int(np.log2(size)),
        "upper": int(20 * upper / (upper + lower + 1)),
        "marks": int(40 * marks / size),
        "marks a word": int(4 * marks / spaces),
        "doubled marks": int(20 * doubled / spaces),
        "digits": int(20 * digits / size),
        "word length": int(size / spaces),
        "lines": int(200 * letters[10] / size),
    }
    return np.array([xxh32_intdigest(f"{k}={v}".encode()) % BUCKETS for k, v in figures.items()], np.uint32)


def fit(rows: list[np.ndarray], target: np.ndarray, width: int, steps: int = 120, ridge: float = 1e-5) -> np.ndarray:
    """Logistic regression on sets of features below ``width``, by gradient steps scaled per feature; the intercept is last."""
    ids, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(f) for f in rows])
    weights, seen = np.zeros(width + 1), np.full(width + 1, 1e-8)
    for _ in range(steps):
        wrong = chance(np.bincount(row, weights[ids], minlength=len(rows)) + weights[-1]) - target
        slope = np.append(np.bincount(ids, wrong[row], minlength=width), wrong.sum()) / len(rows) + ridge * weights
        seen += slope**2
        weights -= 0.3 * slope / np.sqrt(seen)
    return weights


def chance(log_odds: np.ndarray) -> np.ndarray:
    """Log-odds as probabilities."""
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def calibrate(scores: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Weights of a logistic model over columns of scores, with the intercept last (Newton steps)."""
    x = np.column_stack([scores, np.ones(len(scores))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = chance(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (p - target) + 1e-2 * w)
    return w


@dataclass(frozen=True)
class View:
    """The weights of the features that count in one view, and the intercept last."""

    buckets: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        """A weight for every bucket, and the intercept."""
        every = np.zeros(BUCKETS + 1)
        every[np.append(self.buckets, BUCKETS)] = self.weights
        return every


@dataclass(frozen=True)
class QualityModel:
    """Both views and the weights of their combination."""

    text: View
    page: View
    combined: np.ndarray

    def score(self, texts: pa.Array, langs: pa.Array, sources: pa.Array) -> np.ndarray:
        """The probability that each document is fit for training."""
        views = np.clip(margins((self.text.dense(), self.page.dense()), texts, langs, sources), -20, 20)
        return chance(views @ self.combined[:-1] + self.combined[-1])


def _features(docs: DataFrame, text_col: str) -> list:
    """The text and page columns that both views are computed from."""
    empty = F.lit(None).cast("string")
    lang, source = (F.col(c).cast("string") if c in docs.columns else empty for c in ("lang", "source"))
    return [F.coalesce(F.col(text_col), F.lit("")), lang, source]


def _views(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The features of both views, document by document."""
    for text, lang, source in zip(texts.cast(pa.binary()), langs, sources):
        raw = text.as_py()
        yield text_features(raw), page_features(raw, lang.as_py(), source.as_py())


def _packed_features(inputs: list[Column], taken: Broadcast | None = None) -> Column:
    """The buckets of both views as ``text`` and ``page``; of the text only those marked in ``taken``, if given."""

    @F.arrow_udf("text binary, page binary")
    def of(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Array:
        packed = []
        for text, page in _views(texts, langs, sources):
            packed.append([(text[taken.value[text]] if taken else text).astype("<u4").tobytes(), page.astype("<u4").tobytes()])
        return pa.StructArray.from_arrays([pa.array([p[i] for p in packed], pa.binary()) for i in (0, 1)], ["text", "page"])

    return of(*inputs)


def margins(weights: tuple[np.ndarray, np.ndarray], texts: pa.Array, langs: pa.Array, sources: pa.Array) -> np.ndarray:
    """The log-odds of every document in both views, as two columns; the last weight of a view is its intercept."""
    found = ([w[view].sum() + w[-1] for w, view in zip(weights, views)] for views in _views(texts, langs, sources))
    return np.array(list(found), float).reshape(-1, 2)


def telling_features(rows: DataFrame, view: str, target: str, errors: float = TELLING) -> np.ndarray:
    """The buckets of a view whose documents differ from the average by over ``errors`` standard errors.

    The many rare words would otherwise fit the sample's noise.  ``rows`` has the packed buckets and a ``target`` of 0 or 1.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for features, label in zip(batch.column(0), batch.column(1).to_pylist()):
                ids = np.frombuffer(features.as_buffer(), "<u4")
                found[ids] += 1
                good[ids] += label
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used]), pa.array(good[used])], names=["bucket", "n", "good"])

    known = rows.filter(F.col(target).isNotNull())
    share = min(max(known.agg(F.avg(target)).first()[0] or 0, 1e-3), 1 - 1e-3)
    counts = known.select(view, target).mapInArrow(count, "bucket long, n long, good long").groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    excess = F.abs(F.col("good") - F.col("n") * share)
    telling = counts.filter(excess > errors * F.sqrt(F.col("n") * share * (1 - share) + 1)).select("bucket").collect()
    return np.union1d([r[0] for r in telling], SIZES).astype(np.int64)


def fit_view(rows: DataFrame, view: str, target: str) -> View:
    """One view, fitted on the ``rows`` that have a ``target``."""
    used = telling_features(rows, view, target)
    shared = rows.sparkSession.sparkContext.broadcast(used)

    @F.arrow_udf("binary")
    def narrowed(features: pa.Array) -> pa.Array:
        places = np.full(BUCKETS, -1, "<i4")
        places[shared.value] = np.arange(len(shared.value))
        found = (np.sort(places[np.frombuffer(f.as_buffer(), "<u4")]) for f in features)
        return pa.array((f[np.searchsorted(f, 0) :].tobytes() for f in found), pa.binary())

    # The order of a sum changes its last digits, so the rows are sorted to get the same weights each time.
    kept = sorted(rows.filter(F.col(target).isNotNull()).select(narrowed(view), target).collect())
    return View(used, fit([np.frombuffer(r[0], "<i4") for r in kept], np.array([r[1] for r in kept], float), len(used)))


def _packed_margins(views: Broadcast) -> Column:
    """The log-odds of both views from packed features, as ``text`` and ``page``."""

    @F.arrow_udf("text double, page double")
    def of(text: pa.Array, page: pa.Array) -> pa.Array:
        found = ([w[np.frombuffer(f.as_buffer(), "<u4")].sum() + w[-1] for f in view] for w, view in zip([v.dense() for v in views.value], (text, page)))
        return pa.StructArray.from_arrays([pa.array(m, pa.float64()) for m in found], ["text", "page"])

    # Otherwise a filter on the result would be moved below it and compute it a second time.
    return of.asNondeterministic()("text", "page")


def train_quality_model(
    docs: DataFrame, labels: DataFrame, text_col: str = "text", rounds: int = ROUNDS, fitted: int = 10_000, taught: int = 2_500
) -> QualityModel | None:
    """A model of which documents are fit for training: of ``quality`` 1 and not ``toxic``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; rows without an id or a quality are left out, and
    of several labels for a document the worst counts.  In each of the ``rounds`` both views score every unlabelled
    document of ``docs``.  A view is fitted on at most ``fitted`` labelled documents and ``taught`` of those that the other
    view is sure of, drawn by a hash of the id; with more of these, their errors outweigh the labels.  Without both good
    and bad labelled documents the result is None.
    """
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) != 1)).cast("int")
    named = cut(labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min(good).alias("target")))
    present = named.join(docs.select("doc_id"), "doc_id", "left_semi")
    marked = cut(present.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fitted))
    if marked.select("target").distinct().count() < 2:
        return None
    held = F.pmod(F.xxhash64(F.lit("held out"), "doc_id"), F.lit(HELD_OUT)) == 0
    learnt = marked.filter(~held).select("doc_id", F.col("target").alias("for_text"), F.col("target").alias("for_page"))
    inputs, shared = _features(docs, text_col), docs.sparkSession.sparkContext.broadcast
    known = docs.join(F.broadcast(learnt), "doc_id").select("for_text", _packed_features(inputs).alias("views")).select("for_text", "views.text")
    # Written first: computing and counting features in one stage would keep two Python workers for every task in memory.
    known = written(known)
    taken = np.zeros(BUCKETS, bool)
    taken[telling_features(known, "text", "for_text", PROMISING)] = True
    # Texts are read once for all rounds.
    every = written(docs.filter("doc_id IS NOT NULL").select("doc_id", _packed_features(inputs, shared(taken)).alias("views")).select("doc_id", "views.*"))
    chosen = learnt
    for i in range(rounds + 1):
        rows = written(every.join(F.broadcast(chosen), "doc_id"))  # at most ``fitted`` documents and twice ``taught``
        views = [fit_view(rows, "text", "for_text"), fit_view(rows, "page", "for_page")]
        odds = _packed_margins(shared(views)).alias("odds")
        if i < rounds:
            sure = np.log(SURE / (1 - SURE))
            scored = every.select("doc_id", odds).select("doc_id", "odds.*").filter((F.abs("text") > sure) | (F.abs("page") > sure))
            fresh = written(scored.join(named, "doc_id", "left_anti"))
            drawn = [fresh.filter(F.abs(view) > sure).orderBy(F.xxhash64(F.lit(i), "doc_id"), "doc_id").limit(taught) for view in ("page", "text")]
            none = F.lit(None).cast("int")
            lessons = drawn[0].select("doc_id", (F.col("page") > 0).cast("int").alias("for_text"), none.alias("for_page")).union(
                drawn[1].select("doc_id", none, (F.col("text") > 0).cast("int")))
            chosen = learnt.union(lessons.groupBy("doc_id").agg(F.max("for_text").alias("for_text"), F.max("for_page").alias("for_page")))
    tested = every.join(F.broadcast(marked.filter(held)), "doc_id").select("target", odds)
    found = np.array(tested.select("odds.*", "target").orderBy("text", "page", "target").collect(), float).reshape(-1, 3)
    return QualityModel(*views, calibrate(np.clip(found[:, :2], -20, 20), found[:, 2]))


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``: the probability that a document is fit for training (1 without a model).

    Null texts count as empty.  A column that already has the name is replaced.
    """
    if model is None:
        return docs.withColumn(score_col, F.lit(1.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts, langs, sources))

    return docs.withColumn(score_col, score(*_features(docs, text_col)))


def drop_poor_documents(docs: DataFrame, labels: DataFrame, text_col: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` without those that the model scores below ``keep_from``; all columns stay."""
    score = free_name(docs, "score")
    scored = score_quality(docs, train_quality_model(docs, labels, text_col), text_col, score)
    return scored.filter(F.col(score) >= keep_from).drop(score)
