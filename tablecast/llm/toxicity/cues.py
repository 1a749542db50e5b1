"""A sparse model of character n-grams that indicate toxic text, trained on labelled documents.

An n-gram can occur anywhere in a word and can include a leading or trailing space. The model thus
generalises to other inflections, to compounds, and to text and scripts written without spaces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablecast.functions.literals import typed_literal
from tablecast.llm import arrays
from tablecast.llm.batches import map_slices, sliced_udf
from tablecast.llm.sparse_join import sparse_join
from tablecast.llm.tokens import TOKEN_SLICE_SIZE, Tokens
from tablecast.sources.scratch import scratch_tables

# Cue weights are summed over a sliding window of this length, so that a long text neither dilutes
# nor inflates the score.
PASSAGE_CHARS = 1_200

# Cue selection runs on the driver up to this many input rows, which avoids a Spark pass per cue.
MAX_LOCAL_ROWS = 2_000_000

_NGRAM_LENGTHS = range(4, 9)
_COUNTS_SCHEMA = "documents double, toxic double, clean double"

# Candidate thresholds: toxic document frequency, and lift in toxic over clean documents.
_MIN_DOCUMENTS = 2
_MIN_LIFT = 12

# Minimum log-likelihood ratio for an n-gram to be added to the model.
_MIN_GAIN = 6.5

# A toxic document's weight decays by this factor for each selected cue it matches. Otherwise every
# rare word in a passage quoted by several toxic documents would become a cue.
_EXPLAINED_FRACTION = 0.85

# Sublinear term frequency exponent: repeats within a document are less informative than
# occurrences in other documents.
_OCCURRENCE_DAMPING = 0.75


@dataclass(frozen=True)
class Cues:
    """N-grams, each weighted by the fraction of its occurrences that are in toxic documents."""

    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        num_toxic: int,
        num_clean: int,
        max_local_rows: int = MAX_LOCAL_ROWS,
    ) -> Cues:
        """Select cues from all n-grams in ``docs``, given its toxic and clean document counts.

        ``docs`` has a deobfuscated ``text`` column and a boolean ``toxic`` column. The result does
        not depend on ``max_local_rows``.
        """
        if not num_toxic or not num_clean:
            return cls({})
        with scratch_tables(docs.sparkSession) as materialize:
            word_counts = materialize(
                _aggregate_counts(docs.select("text", "toxic"), _count_words)
            )
            gram_counts = _aggregate_counts(
                word_counts, _count_ngrams
            ).withColumnRenamed("key", "gram")
            has_high_lift = (
                F.col("toxic") * num_clean > F.col("clean") * num_toxic * _MIN_LIFT
            )
            candidates = materialize(
                gram_counts.filter(
                    has_high_lift & (F.col("documents") >= _MIN_DOCUMENTS)
                )
            )

            # Map words to their candidate n-grams, and toxic documents to those words.
            toxic_vocab = word_counts.filter(F.col("documents") > 0).select("key")
            word_grams = map_slices(
                toxic_vocab, _explode_word_ngrams, "word string, gram string"
            )
            word_grams = materialize(
                word_grams.join(candidates.drop("documents"), "gram")
            )
            toxic_docs = docs.filter("toxic").select(
                "text", F.monotonically_increasing_id()
            )
            doc_words = map_slices(
                toxic_docs,
                _count_document_words,
                "doc bigint, word string, uses double",
            )
            doc_words = materialize(
                sparse_join(
                    doc_words, word_grams.select("word").distinct(), "word", "semi"
                )
            )

            docs_by_gram = (
                doc_words.join(word_grams, "word")
                .select("gram", "doc")
                .distinct()
                .groupBy("gram")
            )
            frequent_grams = docs_by_gram.count().filter(
                F.col("count") >= _MIN_DOCUMENTS
            )
            word_grams = materialize(word_grams.join(frequent_grams, "gram", "semi"))
            if doc_words.count() + word_grams.count() <= max_local_rows:
                return cls(
                    _select_cues_local(
                        doc_words.toArrow(), word_grams.toArrow(), num_toxic, num_clean
                    )
                )
            return cls(
                _select_cues_distributed(doc_words, word_grams, num_toxic, num_clean)
            )

    def worst_passage(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum total cue weight in any passage, and that passage's length."""
        max_weights = np.zeros(len(texts))
        lengths = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts.to_pylist()):
            lengths[i] = min(len(text) + 1, PASSAGE_CHARS)
            if matches := list(self._hits(text)):
                ends, weights = np.array(matches).T
                prefix_sums = np.append(0, np.cumsum(weights))
                max_weights[i] = max(
                    prefix_sums[ends.searchsorted(ends + PASSAGE_CHARS)]
                    - prefix_sums[:-1]
                )
        return max_weights.round(6), lengths

    def _hits(self, text: str) -> Iterator[tuple[int, float]]:
        """Yield the end offset and weight of each non-overlapping cue match in ``text``."""
        last_end = -1
        for end, gram in self._automaton.iter(f" {text} ") if self.weights else ():
            if end - len(gram) >= last_end:
                last_end = end
                yield end, self.weights[gram]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for gram in self.weights:
            automaton.add_word(gram, gram)
        automaton.make_automaton()
        return automaton


def _char_ngrams(word: str) -> set[str]:
    padded = f" {word} "
    return {
        padded[i : i + n] for n in _NGRAM_LENGTHS for i in range(len(padded) - n + 1)
    }


def _tie_break_key(gram: str) -> tuple:
    """Break ties on gain: prefer fewer spaces, then longer n-grams (fewer accidental matches)."""
    return gram.count(" "), -len(gram), gram


def _count_word_occurrences(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and parallel arrays of text index, word index and damped count.

    A bigram repeated within a text counts once.
    """
    tokens = Tokens.of(texts)
    radix = len(tokens.spellings) + 1
    prev_words = np.roll(tokens.indices, 1) + 1
    prev_words[tokens.offsets[:-1]] = 0
    bigram_keys = np.sort(
        (arrays.row_indices(tokens.offsets) * radix + tokens.indices) * radix
        + prev_words
    )
    doc_word_keys = bigram_keys[arrays.run_start_mask(bigram_keys)] // radix
    run_starts = np.flatnonzero(arrays.run_start_mask(doc_word_keys))
    counts = np.diff(run_starts, append=len(doc_word_keys))
    return (
        tokens.spellings,
        *np.divmod(doc_word_keys[run_starts], radix),
        counts**_OCCURRENCE_DAMPING,
    )


def _aggregate_counts(df: DataFrame, count_fn: Callable[..., dict]) -> DataFrame:
    counts = map_slices(df, count_fn, f"key string, {_COUNTS_SCHEMA}", TOKEN_SLICE_SIZE)
    return counts.groupBy("key").sum().toDF(*counts.columns)


def _count_words(texts: pa.Array, labels: pa.Array) -> dict:
    words, text_idx, word_idx, counts = _count_word_occurrences(texts)
    is_toxic = np.asarray(labels)[text_idx]
    return _sum_by_key(words, word_idx, is_toxic, counts * is_toxic, counts * ~is_toxic)


def _flatten_ngrams(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the n-grams of all ``words``, and the index of each n-gram's source word."""
    grams = pa.array(map(_char_ngrams, words.to_pylist()), pa.list_(pa.string()))
    return grams.flatten(), arrays.row_indices(arrays.list_offsets(grams))


def _count_ngrams(words: pa.Array, *counts: pa.Array) -> dict:
    grams, word_idx = _flatten_ngrams(words)
    encoded = grams.dictionary_encode()
    return _sum_by_key(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        *(c.to_numpy()[word_idx] for c in counts),
    )


def _sum_by_key(keys: pa.Array, key_idx: np.ndarray, *counts: np.ndarray) -> dict:
    sums = (np.bincount(key_idx, count, len(keys)).astype(float) for count in counts)
    return dict(zip(("key", "documents", "toxic", "clean"), (keys, *sums)))


def _explode_word_ngrams(words: pa.Array) -> dict:
    grams, word_idx = _flatten_ngrams(words)
    return {"word": words.take(word_idx), "gram": grams}


def _count_document_words(texts: pa.Array, numbers: pa.Array) -> dict:
    words, text_idx, word_idx, counts = _count_word_occurrences(texts)
    return {"doc": numbers.take(text_idx), "word": words.take(word_idx), "uses": counts}


def _select_cues_local(
    doc_words: pa.Table, word_grams: pa.Table, num_toxic: int, num_clean: int
) -> dict[str, float]:
    """Greedily select n-grams by gain, excluding each cue's matching words from later rounds."""
    grams = pa.array(
        sorted(word_grams["gram"].unique().to_pylist(), key=_tie_break_key), pa.string()
    )
    words = doc_words["word"].unique()
    docs = doc_words["doc"].unique()
    doc_idx = _index_in(doc_words["doc"], docs)
    word_idx = _index_in(doc_words["word"], words)
    gram_word_idx = _index_in(word_grams["word"], words)
    gram_idx = _index_in(word_grams["gram"], grams)
    totals = word_grams.take(_index_in(grams, word_grams["gram"].combine_chunks()))
    total_toxic_counts = totals["toxic"].to_numpy()
    clean_counts = totals["clean"].to_numpy()

    cues = {}
    residual_counts = np.array(doc_words["uses"])
    doc_weights = np.ones(num_toxic)
    while True:
        word_counts = np.bincount(
            word_idx, residual_counts * doc_weights[doc_idx], len(words)
        )
        toxic_counts = np.bincount(gram_idx, word_counts[gram_word_idx], len(grams))
        gains = _log_likelihood_gain(
            toxic_counts, clean_counts, max(doc_weights.sum(), 1), num_clean
        ).round(4)
        if gains.max(initial=0) < _MIN_GAIN:
            return cues
        best = gains.argmax()
        cues[grams[best].as_py()] = _smoothed_precision(
            total_toxic_counts[best], clean_counts[best]
        )
        is_covered = np.isin(word_idx, gram_word_idx[gram_idx == best])
        doc_weights *= _EXPLAINED_FRACTION ** np.bincount(
            doc_idx[is_covered], residual_counts[is_covered], num_toxic
        )
        residual_counts = np.where(is_covered, 0, residual_counts)


def _select_cues_distributed(
    doc_words: DataFrame, word_grams: DataFrame, num_toxic: int, num_clean: int
) -> dict[str, float]:
    """Run the same selection as :func:`_select_cues_local` in Spark, for inputs of any size."""
    cues = {}
    while best := _find_next_cue(
        doc_words, word_grams, list(cues), num_toxic, num_clean
    ):
        cues[best.gram] = _smoothed_precision(best.toxic, best.clean)
    return cues


def _find_next_cue(
    doc_words: DataFrame,
    word_grams: DataFrame,
    cues: list[str],
    num_toxic: int,
    num_clean: int,
) -> Row | None:
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    gram = F.col("gram")
    is_covered = F.exists(
        typed_literal(cues, "array<string>"), lambda cue: padded.contains(cue)
    )
    doc_weight = F.pow(_EXPLAINED_FRACTION, F.sum("uses")).alias("share")
    doc_weights = doc_words.filter(is_covered).groupBy("doc").agg(doc_weight)
    total_weight = max(
        num_toxic - (doc_weights.agg(F.sum(1 - F.col("share"))).first()[0] or 0), 1
    )

    def compute_gains(toxic_counts: pa.Array, clean_counts: pa.Array) -> pa.Array:
        gains = _log_likelihood_gain(
            toxic_counts.to_numpy(), clean_counts.to_numpy(), total_weight, num_clean
        )
        return pa.array(gains.round(4))

    residual_count = F.sum(F.col("uses") * F.coalesce("share", F.lit(1.0))).alias(
        "left"
    )
    word_counts = (
        doc_words.filter(~is_covered)
        .join(doc_weights, "doc", "left")
        .groupBy("word")
        .agg(residual_count)
    )
    counts_by_gram = word_counts.join(word_grams, "word").groupBy(
        "gram", "toxic", "clean"
    )
    return (
        counts_by_gram.agg(F.sum("left").alias("left"))
        .withColumn("gain", sliced_udf(compute_gains, "double")("left", "clean"))
        .filter(F.col("gain") >= _MIN_GAIN)
        .orderBy(
            F.desc("gain"), F.regexp_count(gram, F.lit(" ")), -F.length(gram), gram
        )
        .first()
    )


def _index_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).to_numpy().astype(np.int64)


def _smoothed_precision(toxic_count: float, clean_count: float) -> float:
    return round(float(toxic_count / (toxic_count + clean_count + 1)), 4)


def _log_likelihood_gain(
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    num_toxic: float,
    num_clean: float,
) -> np.ndarray:
    """Return each n-gram's log-likelihood ratio for toxic association versus label independence."""
    observed = np.maximum([toxic_counts, clean_counts], 1e-9)
    expected = (
        observed.sum(axis=0)
        * np.array([[num_toxic], [num_clean]])
        / (num_toxic + num_clean)
    )
    return (observed * np.log(observed / expected)).sum(axis=0) * (
        observed[0] > expected[0]
    )
