"""Language identification for texts that may mix several languages.

Each language is a table of byte trigram frequencies, learnt from labelled
texts. A text is a mixture: every word comes from one of the languages, and
expectation-maximisation estimates their proportions. The set of languages is
then the one with the highest penalised likelihood, so a language that explains
only a few stray words is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.text import slices, word_spans

UNKNOWN = "und"
DOCS_PER_LANGUAGE = 5_000
GRAM_BITS = 16
SMOOTHING = 0.5
EM_STEPS = 10
PORTION_BYTES = 1 << 18
PENALTY = 2.0
LEAST_LIKELIHOOD = 1e-5

LETTER_BYTES = np.array([97 <= b < 123 or b >= 128 for b in range(256)])


class LanguageModel(NamedTuple):
    """Names of the languages and the log frequency of each trigram (rows) in each."""

    names: list[str]
    log_frequency: np.ndarray


def _grams(data: np.ndarray) -> np.ndarray:
    """The number of the trigram around each byte; all but letters count as one character."""
    letters = np.full(len(data) + 2, 32, np.uint32)
    letters[1:-1] = np.where(LETTER_BYTES[data], data, 32)
    code = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of each language in one partition."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column("lang")
        for name in pc.unique(languages).to_pylist():
            total = counts.setdefault(name, np.zeros(1 << GRAM_BITS, np.int64))
            for part in slices(batch.column("text").filter(pc.equal(languages, name))):
                grams = _grams(part.data)[LETTER_BYTES[part.data]]
                total += np.bincount(grams, minlength=len(total))
    for name, total in counts.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()),
             pa.array(total[seen], pa.int64())], ["lang", "gram", "n"])


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang",
                  key: str = "doc_id", docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn one trigram table per language from labelled texts.

    At most about ``docs_per_language`` texts of each language are read, chosen by
    a hash of their key: a few thousand texts settle the frequencies, however large
    the corpus is. Rows with a null text or language are ignored. Without labelled
    texts the model has no language and calls every text ``und``.
    """
    rows = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.lower(text).alias("text"), F.col(language).alias("lang"),
        F.pmod(F.xxhash64(key), F.lit(1 << 30)).alias("draw"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1 << GRAM_BITS, 0), np.float32))
    limit = F.create_map(*[F.lit(x) for name, n in sizes.items()
                           for x in (name, int(min(1, docs_per_language / n) * (1 << 30)))])
    counted = (rows.where(F.col("draw") < limit[F.col("lang")]).select("lang", "text")
               .mapInArrow(_count_grams, "lang string, gram int, n bigint")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(sizes)
    table = np.full((1 << GRAM_BITS, len(names)), SMOOTHING)
    column = pc.index_in(counted["lang"], pa.array(names)).to_numpy()
    table[counted["gram"].to_numpy(), column] += counted["n"].to_numpy()
    return LanguageModel(names, np.log(table / table.sum(axis=0)).astype(np.float32))


def language_mixture(text: Column, model) -> Column:
    """The languages of a text: struct(language, score, languages).

    ``model`` is a broadcast variable holding a ``LanguageModel``. ``languages`` is
    the chosen set, largest part first; ``language`` is its first member and
    ``score`` that language's share of the words, from 0 to 1. A null text or one
    without letters is ``und`` with score 0 and no languages.
    """

    @F.arrow_udf("struct<language: string, score: double, languages: array<string>>")
    def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*model.value.names, UNKNOWN], object)
        for texts in batches:
            shares, chosen = [np.zeros(0)], [np.zeros((0, len(names) - 1), np.int64)]
            for part in slices(texts, (1 << 22) // max(4, len(names))):
                share, order = _mixtures(part.data, part.offsets, model.value.log_frequency)
                shares.append(share)
                chosen.append(order)
            share, order = np.concatenate(shares), np.concatenate(chosen)
            sets = [[names[i] for i in row if i >= 0] for row in order]
            yield pa.StructArray.from_arrays(
                [pa.array([s[0] if s else UNKNOWN for s in sets], pa.string()),
                 pa.array(share, pa.float64()), pa.array(sets, pa.list_(pa.string()))],
                ["language", "score", "languages"])

    # Spark repeats the step for each use of its result unless it is marked like this.
    return infer.asNondeterministic()(F.when(text.rlike(r"\p{L}"), F.lower(text)))


def _word_likelihoods(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                      log_frequency: np.ndarray) -> np.ndarray:
    """How likely each word is in each language, next to its best one.

    Words are taken in portions, so a long text needs little more memory than its words.
    """
    likely = np.empty((len(starts), log_frequency.shape[1]), np.float32)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + PORTION_BYTES)))
        begin, end = starts[first], ends[last - 1]
        sums = np.zeros((end - begin + 1, likely.shape[1]))
        np.cumsum(log_frequency[_grams(data[begin:end])], axis=0, dtype=np.float64, out=sums[1:])
        part = sums[ends[first:last] - begin] - sums[starts[first:last] - begin]
        likely[first:last] = np.exp(part - part.max(axis=1, keepdims=True))
        first = last
    return np.maximum(likely, LEAST_LIKELIHOOD, out=likely)


def _mixtures(data: np.ndarray, offsets: np.ndarray,
              log_frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The main language's share, and the chosen languages (then -1), of each text."""
    rows, languages = len(offsets) - 1, log_frequency.shape[1]
    share, chosen = np.zeros(rows), np.full((rows, languages), -1)
    starts, ends, owner = word_spans(data, offsets, LETTER_BYTES)
    if not len(starts) or not languages:
        return share, chosen
    likely = _word_likelihoods(data, starts, ends, log_frequency)

    found, first, words = np.unique(owner, return_index=True, return_counts=True)
    text = np.repeat(np.arange(len(found)), words)
    part = np.full((len(found), languages), 1 / languages, np.float32)
    for _ in range(EM_STEPS):
        weight = likely * part[text]
        weight /= weight.sum(axis=1, keepdims=True)
        part = np.add.reduceat(weight, first, axis=0) / words[:, None].astype(np.float32)

    order = np.argsort(-part, axis=1, kind="stable")
    part = np.take_along_axis(part, order, axis=1)
    mixed = np.cumsum(np.take_along_axis(likely, order[text], axis=1) * part[text], axis=1)
    covered = np.cumsum(part, axis=1)
    fit = np.add.reduceat(np.log(np.maximum(mixed, 1e-30)), first, axis=0, dtype=np.float64)
    fit -= words[:, None] * np.log(covered)
    fit -= PENALTY * np.arange(languages) * np.log(words + 1)[:, None]
    size = np.argmax(fit, axis=1)
    share[found] = np.clip(part[:, 0] / np.take_along_axis(covered, size[:, None], axis=1)[:, 0],
                           0, 1)
    chosen[found] = np.where(np.arange(languages) <= size[:, None], order, -1)
    return share, chosen


def with_language(documents: DataFrame, model: LanguageModel, text: str = "text",
                  column: str = "language_mixture") -> DataFrame:
    """The documents and one more column, as ``language_mixture`` describes it."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.withColumn(column, language_mixture(F.col(text), shared))
