"""Score texts for toxicity without holding the mention of a group against them.

The classifier is a logistic regression on short letter sequences, which also catch
parts of compound and inflected words. Labelled texts often mention some groups mostly
in insults, and a plain classifier learns to mistrust the names of these groups.
Against this, every sentence of the labelled texts that names a group is copied with
other groups in its place, and the fit is penalised for each change of score between
the two. What remains is what the sentences say, not whom they speak of.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.tables import stored
from fareflow.llm.text import mix, slices

MAX_ROWS = 20_000
MAX_FEATURES = 1_000
LEAST_EVIDENCE = 12.0
LEAST_TEXTS = 3
RIDGE = 1e-4
FAIRNESS = 10.0
NEWTON_STEPS = 25
GRAM = 5
TABLE_BITS = 20

# Words for groups of people; the words of a line can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("woman", "man"), ("women", "men"), ("girls", "boys"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("musulmans", "chrétiens", "juifs", "athées"), ("femmes", "hommes"),
    ("moslems", "muslime", "christen", "juden", "atheisten"), ("frauen", "männer"),
    ("musulmanes", "cristianos", "judíos", "ateos"), ("mujeres", "hombres"),
)

_LETTER = np.array([97 <= b < 123 or b >= 128 for b in range(256)])
_SENTENCE = re.compile(r"[^.!?\n]+")


class ToxicityModel(NamedTuple):
    """Letter sequences as sorted codes, their weights and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of the letters from each place on, and the limits of the texts.

    All but letters count as spaces. Enough of them stand between the texts to keep a
    sequence from reaching into the next.
    """
    gaps = np.repeat(offsets, GRAM - 1)
    letters = np.insert(np.where(_LETTER[data], data, 32), gaps, 32).astype(np.uint64)
    codes = np.zeros(max(0, len(letters) - GRAM + 1), np.uint64)
    for k in range(GRAM):
        codes = (codes << np.uint64(8)) | letters[k:k + len(codes)]
    return codes, offsets + np.arange(len(offsets)) * (GRAM - 1)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each letter sequence stands."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for part in slices(batch.column("text")):
            codes, limits = _grams(part.data, part.offsets)
            single = [np.unique(codes[a:b]) for a, b in zip(limits, limits[1:])]
            found, which = np.unique(np.concatenate(single), return_inverse=True)
            label = np.repeat(toxic[part.first:part.first + part.rows], [len(s) for s in single])
            hits = np.bincount(which, label, minlength=len(found)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({
                "gram": found.view(np.int64), "toxic": hits,
                "other": np.bincount(which, minlength=len(found)) - hits})


def _present(grams: np.ndarray, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per slice: first text, number of texts, and pairs of (text, feature) without repeats."""
    table = np.zeros(1 << TABLE_BITS, np.bool_)
    table[(mix(grams) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] = True
    for part in slices(texts):
        codes, limits = _grams(part.data, part.offsets)
        near = np.flatnonzero(table[(mix(codes) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)])
        feature = np.minimum(np.searchsorted(grams, codes[near]), max(0, len(grams) - 1))
        hit = grams[feature] == codes[near] if len(grams) else np.zeros(0, np.bool_)
        text = np.searchsorted(limits, near[hit], side="right") - 1
        pairs = np.unique(text * max(1, len(grams)) + feature[hit])
        yield part.first, part.rows, pairs // max(1, len(grams)), pairs % max(1, len(grams))


def features(text: Column, grams: np.ndarray) -> Column:
    """Which of the letter sequences stand in a text, as an array of their numbers."""

    @F.arrow_udf("array<int>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, all_features = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
            for _, rows, owner, feature in _present(grams, texts):
                counts.append(np.bincount(owner, minlength=rows))
                all_features.append(feature)
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()),
                                           pa.array(np.concatenate(all_features), pa.int32()))

    return found(F.lower(text))


def swapped_sentences(text: str, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> list[tuple[str, str]]:
    """Each sentence of a lower-case text that names a group, with every other group in its place."""
    other, names = _swaps(groups)
    found = []
    for sentence in _SENTENCE.findall(text) if names else ():
        if names.search(sentence):
            for k in range(1, max(map(len, groups))):
                swapped = names.sub(lambda m: other[m[0]][k % len(other[m[0]])], sentence)
                if swapped != sentence:
                    found.append((sentence, swapped))
    return found


@lru_cache
def _swaps(groups: tuple[tuple[str, ...], ...]) -> tuple[dict[str, tuple[str, ...]], re.Pattern | None]:
    """The line of each term, beginning with it, and a pattern that finds all terms."""
    other = {term: group[i:] + group[:i] for group in groups for i, term in enumerate(group)}
    terms = "|".join(map(re.escape, sorted(other, key=len, reverse=True)))
    return other, re.compile(rf"(?<!\w)(?:{terms})(?!\w)") if other else None


def swap_changes(text: Column, grams: np.ndarray, groups: tuple[tuple[str, ...], ...]) -> Column:
    """What swapping groups changes: an array of (lost, won), lists of features, per sentence."""

    @F.arrow_udf("array<struct<lost: array<int>, won: array<int>>>")
    def changes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        numbers = pa.list_(pa.int32())
        for texts in batches:
            found = []
            for text in texts:
                pairs = swapped_sentences(text.as_py() or "", groups)
                present: list[set[int]] = [set() for _ in range(2 * len(pairs))]
                for first, _, owner, feature in _present(grams, pa.array(
                        [s for pair in pairs for s in pair], pa.string())):
                    for o, f in zip(owner.tolist(), feature.tolist()):
                        present[first + o].add(f)
                found.append([{"lost": sorted(a - b), "won": sorted(b - a)}
                              for a, b in zip(present[::2], present[1::2])])
            yield pa.array(found, pa.list_(pa.struct([("lost", numbers), ("won", numbers)])))

    return changes(F.lower(text))


def fit_toxicity(documents: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic",
                 key: str = "doc_id", max_rows: int = MAX_ROWS, max_features: int = MAX_FEATURES,
                 fairness: float = FAIRNESS,
                 groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit the classifier on documents whose ``key`` is labelled 1 (toxic) or 0.

    About ``max_rows`` labels are used at most, half of them of each kind where there are
    enough, chosen by a hash of their key; weights restore the labels' shares. Features
    are the letter sequences whose presence tells most about the label. ``fairness`` weighs
    the penalty on score changes when a sentence's groups are swapped. Null texts count as
    empty and null labels and keys are ignored; of several labels for a key the highest
    counts. Without labels of both kinds every text scores 0, or 1 if all are toxic.
    """
    rows = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(
        F.col(key).alias("key")).agg(F.max(F.col(label).cast("int")).alias("toxic"))
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    none = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 30.0 if set(sizes) == {1} else -30.0)
    if len(sizes) < 2:
        return none
    share = {k: min(1.0, max_rows / 2 / n) for k, n in sizes.items()}
    limit = F.when(F.col("toxic") == 1, int(share[1] * (1 << 30))).otherwise(int(share[0] * (1 << 30)))
    drawn = rows.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < limit)
    # The labels drawn are a few numbers for about max_rows keys, however many there are.
    sample = stored(documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).join(
        F.broadcast(drawn), "key").select("text", "toxic"), "labelled-texts")

    counts = sample.select(F.lower("text").alias("text"), "toxic").mapInArrow(
        _count_grams, "gram long, toxic long, other long").groupBy("gram").agg(
        F.sum("toxic").alias("a"), F.sum("other").alias("b"))
    total = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(total) < 2:
        return none
    chosen = (counts.where(F.col("a") + F.col("b") >= LEAST_TEXTS)
              .withColumn("evidence", _evidence(F.col("a"), F.col("b"), total[1], total[0]))
              .where(F.col("evidence") > LEAST_EVIDENCE)
              .orderBy(F.desc("evidence"), "gram").limit(max_features).select("gram").collect())
    grams = np.sort(np.array([r.gram for r in chosen], np.int64).view(np.uint64))

    read = sample.select("toxic", features(F.col("text"), grams).alias("f")).toArrow()
    toxic = read["toxic"].to_numpy().astype(np.float64)
    present = _matrix(read["f"].to_pylist(), len(grams))
    changes = sample.select(F.explode(swap_changes(F.col("text"), grams, groups)).alias("c")).groupBy(
        "c.lost", "c.won").count().collect()
    change = (_matrix([r.won for r in changes], len(grams)) - _matrix([r.lost for r in changes], len(grams)))
    times = np.array([r["count"] for r in changes], np.float64)
    return ToxicityModel(grams, *_fit(present, toxic, np.where(toxic == 1, 1 / share[1], 1 / share[0]),
                                      change, fairness * times / max(1.0, times.sum())))


def _evidence(a: Column, b: Column, toxic: int, other: int) -> Column:
    """How much a feature tells about the label (the G statistic of its two by two table)."""
    total, seen = toxic + other, a + b

    def term(n: Column, row: Column, column: int) -> Column:
        return F.when(n > 0, n * F.log(n * total / (row * column))).otherwise(0.0)

    return 2 * (term(a, seen, toxic) + term(b, seen, other)
                + term(toxic - a, total - seen, toxic) + term(other - b, total - seen, other))


def _matrix(rows: list[list[int]], width: int) -> np.ndarray:
    matrix = np.zeros((len(rows), width), np.float32)
    matrix[np.repeat(np.arange(len(rows)), [len(r) for r in rows]),
           np.array([f for r in rows for f in r], np.int64)] = 1
    return matrix


def _fit(present: np.ndarray, toxic: np.ndarray, weight: np.ndarray, change: np.ndarray,
         penalty: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept with the least penalised loss, by Newton's method."""
    x = np.column_stack([present, np.ones(len(present), np.float32)])
    weight = weight / weight.sum()
    ridge = np.full(x.shape[1], RIDGE)
    ridge[-1] = 1e-9
    fixed = np.diag(ridge)
    fixed[:-1, :-1] += (change * penalty[:, None]).T @ change
    w = np.zeros(x.shape[1])
    share = np.clip((weight * toxic).sum(), 1e-6, 1 - 1e-6)
    w[-1] = np.log(share / (1 - share))

    def scores(v: np.ndarray) -> np.ndarray:
        return (x @ v.astype(np.float32)).astype(np.float64)

    def loss(v: np.ndarray) -> float:
        z = scores(v)
        return float((weight * (np.logaddexp(0, z) - toxic * z)).sum() + v @ fixed @ v / 2)

    now = loss(w)
    for _ in range(NEWTON_STEPS):
        score = _sigmoid(scores(w))
        gradient = x.T @ (weight * (score - toxic)).astype(np.float32) + fixed @ w
        curve = (x * (weight * score * (1 - score)).astype(np.float32)[:, None]).T @ x + fixed
        step, size = np.linalg.solve(curve + 1e-9 * np.eye(len(w)), gradient), 1.0
        while (new := loss(w - size * step)) > now and size > 1e-4:
            size /= 2
        if now - new < 1e-7:
            break
        w, now = w - size * step, new
    return w[:-1], float(w[-1])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The chance, from 0 to 1, that a text is toxic. Null and empty texts have no features."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = np.full(len(texts), model.intercept)
            for first, rows, owner, feature in _present(model.grams, texts):
                scores[first:first + rows] += np.bincount(owner, model.weights[feature], minlength=rows)
            yield pa.array(_sigmoid(scores), pa.float64())

    return score(F.lower(text))
