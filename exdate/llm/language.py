"""Two-stage language identification: predict the family, then the language within it.

Families are derived by clustering the languages' byte n-gram profiles, so any label set works. A
one-vs-rest linear SVM per family selects the family. Within a family, one-vs-one SVMs vote on the
language; each is trained on just two languages, so it weights the features that distinguish them
rather than those they share. Families are small, so model size is linear rather than quadratic in
the number of languages.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exdate.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    releasing_memory,
    slice_batches,
)
from exdate.llm.calibration import sigmoid
from exdate.llm.frames import materialize, broadcast_with_code, unpack_row
from exdate.llm.linear_svm import Example, fit_calibrated_svms
from exdate.llm.sql_text import nested_literal, string_literal, uniform
from exdate.session import register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"
HAS_LETTER = "nvl(text RLIKE " + string_literal(r"\p{L}") + ", false)"

_HASH_BITS = 14
_NUM_FEATURES = 1 << _HASH_BITS
_NGRAM_ORDERS = (2, 3, 4)
_SLICE_BYTES = 1 << 16
_FAMILIES_PER_TASK = 8
# Padding adds boundaries to the first and last word and stops n-grams from spanning two texts.
_PADDED_TEXT = f"if({HAS_LETTER}, concat(' ', make_valid_utf8(text), '   '), NULL)"
# Map non-letter ASCII bytes to a space.
_SYMBOLS = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint32
)

# Maps each language in a training task to its sign for every SVM trained by that task.
_SignsByLabel = dict[str, list[int]]


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM per pair of labels; a positive margin favours the first label of the pair."""

    labels: tuple[str, ...]
    # One column per pair, scaled so that margins are calibrated log odds.
    weights: np.ndarray

    def decide(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the label with the most pairwise votes for each row, and its probability.

        Ties are broken by likelihood, then by label order.
        """
        first, second = np.triu_indices(len(self.labels), 1)
        log_odds = np.zeros((len(profiles), len(self.labels), len(self.labels)))
        log_odds[:, first, second] = profiles @ self.weights
        log_odds[:, second, first] = -log_odds[:, first, second]
        # Pairwise coupling, following Price et al. (1994).
        likelihood = 1 / np.exp(np.minimum(-log_odds, 50)).sum(axis=2)
        winners = ((log_odds > 0).sum(axis=2) + likelihood.round(9) / 2).argmax(axis=1)
        probs = likelihood[np.arange(len(profiles)), winners] / likelihood.sum(axis=1)
        return np.array(self.labels, object)[winners], probs


@dataclass(frozen=True)
class LanguageModel:
    """A one-vs-one classifier and a column of one-vs-rest log-odds ``weights`` per family."""

    families: tuple[OneVsOneClassifier, ...]
    weights: np.ndarray

    def predict(self, profiles: np.ndarray) -> pa.Array:
        """Predict each row's family and language, with their joint probability."""
        family_names, langs = np.full((2, len(profiles)), UNDETERMINED, object)
        scores = np.zeros(len(profiles))
        family_ids = np.full(len(profiles), -1)
        if self.families:
            probs = sigmoid((profiles @ self.weights).astype(np.float64))
            if len(self.families) == 1:
                probs = np.ones((len(profiles), 1))
            family_ids = np.where(profiles.max(axis=1) > 0, probs.argmax(axis=1), -1)
            scores = (
                (family_ids >= 0) * probs.max(axis=1) / np.maximum(probs.sum(axis=1), 1)
            )
        for family_id in np.unique(family_ids[family_ids >= 0]):
            classifier = self.families[family_id]
            mask = family_ids == family_id
            langs[mask], lang_probs = classifier.decide(profiles[mask])
            family_names[mask] = "+".join(classifier.labels)
            scores[mask] *= lang_probs
        return pa.record_batch(
            {"family": family_names, "lang": langs, "score": scores}
        ).to_struct_array()


def fit_language_model(
    labelled: DataFrame,
    sample_rows: int = 4000,
    min_rows: int = 24,
    max_family_size: int = 8,
) -> LanguageModel:
    """Train a language identifier on a sample of full texts, balanced by ``lang``.

    The sample targets ``sample_rows`` in total, with a quota of at least ``min_rows`` per language.
    The most similar languages are merged into families of up to ``max_family_size``, until the
    family count falls to the square root of the language count. Rows with no label or no letters
    are ignored, and texts are deduplicated; a model with no training data predicts ``und``. The
    SVMs are fitted on the executors, and at most 32 KB times ``max_family_size + 1`` per language
    is collected to the driver.
    """
    sample = _sample_per_language(labelled, sample_rows, min_rows)
    examples = materialize(
        sample.mapInArrow(_featurize_batches, "lang STRING, used BINARY, values BINARY")
    )
    centroids = (
        examples.groupBy("lang")
        .applyInArrow(_compute_centroid, "lang STRING, centre BINARY")
        .collect()
    )
    families = _cluster_languages(
        {lang: np.frombuffer(c, np.float32) for lang, c in centroids}, max_family_size
    )

    langs = [lang for family in families for lang in family]
    one_vs_rest_tasks = [
        {
            lang: [1 if lang in family else -1 for family in family_batch]
            for lang in langs
        }
        for family_batch in batched(
            families if families[1:] else [], _FAMILIES_PER_TASK
        )
    ]
    one_vs_one_tasks = [
        {
            lang: [(lang == a) - (lang == b) for a, b in combinations(family, 2)]
            for lang in family
        }
        for family in families
    ]
    task_weights = _fit_classifiers(examples, one_vs_one_tasks + one_vs_rest_tasks)
    weights = np.hstack(
        [np.zeros((_NUM_FEATURES, 0), np.float32), *task_weights[len(families) :]]
    )
    return LanguageModel(
        tuple(map(OneVsOneClassifier, families, task_weights)), weights
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``family_pred``, ``lang_pred`` and ``score`` (0 to 1), based only on the full ``text``.

    Null texts and texts without letters get ``und`` with score 0. Rows are scored independently, so
    duplicates get the same language and no shuffle is needed. Existing columns with the output
    names are overwritten.
    """
    broadcast_model = broadcast_with_code(documents, model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        chunks = slice_batches([pa.record_batch({"text": texts})], "text", _SLICE_BYTES)
        return pa.concat_arrays(
            [
                broadcast_model.value.predict(compute_ngram_profiles(chunk["text"]))
                for chunk in chunks
            ]
        )

    @F.arrow_udf("family STRING, lang STRING, score DOUBLE")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return releasing_memory(map)(predict_batch, batches)

    # Mark the UDF nondeterministic so a downstream filter on its result does not evaluate it twice.
    prediction = predict.asNondeterministic()(F.expr(_PADDED_TEXT))
    return unpack_row(
        documents.select(F.expr("struct(*) AS row"), prediction.alias("guess")),
        family_pred="guess.family",
        lang_pred="guess.lang",
        score="guess.score",
    )


def compute_ngram_profiles(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per padded text: the square roots of its hashed n-gram frequencies."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    symbols = _SYMBOLS.take(data)
    n_grams = np.maximum(np.diff(offsets) - max(_NGRAM_ORDERS) + 1, 0)
    starts = concat_ranges(offsets[:-1], n_grams)
    row_offsets = np.repeat(np.arange(len(texts)) << _HASH_BITS, n_grams)
    hashes = np.ones(len(starts), np.uint32)
    flat_indices = []
    for order in range(1, max(_NGRAM_ORDERS) + 1):
        hashes = (hashes ^ symbols[order - 1 :].take(starts)) * np.uint32(0x9E3779B1)
        if order in _NGRAM_ORDERS:
            flat_indices.append(row_offsets + (hashes >> (32 - _HASH_BITS)))
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) << _HASH_BITS
    )
    frequencies = counts.astype(np.float32).reshape(len(texts), _NUM_FEATURES)
    frequencies *= (
        1 / np.maximum(len(_NGRAM_ORDERS) * n_grams, 1, dtype=np.float32)[:, None]
    )
    return np.sqrt(frequencies, out=frequencies)


def _sample_per_language(
    labelled: DataFrame, sample_rows: int, min_rows: int
) -> DataFrame:
    """Sample deterministically by taking each language's distinct texts with the lowest hashes."""
    valid_rows = labelled.filter(f"lang IS NOT NULL AND {HAS_LETTER}").selectExpr(
        "string(lang) AS lang", f"{_PADDED_TEXT} AS text", f"{uniform('text')} AS draw"
    )
    lang_counts = (
        valid_rows.groupBy("lang").agg(F.approx_count_distinct("draw")).collect()
    )
    quota = max(sample_rows // max(len(lang_counts), 1), min_rows)
    fractions = nested_literal(
        {lang: (1.25 * quota + 20) / n for lang, n in lang_counts},
        "MAP<STRING, DOUBLE>",
    )
    return (
        valid_rows.filter(f"draw < {fractions}[lang]")
        .distinct()
        .selectExpr("*", "row_number() OVER (PARTITION BY lang ORDER BY draw) AS place")
        .filter(f"place <= {quota}")
    )


@releasing_memory
def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        profiles = compute_ngram_profiles(batch["text"])
        nonzero = profiles > 0
        offsets = lengths_to_offsets(nonzero.sum(axis=1))
        flat_indices = np.flatnonzero(nonzero)
        indices = to_binary_array(
            (flat_indices % _NUM_FEATURES).astype(np.uint16), offsets
        )
        values = to_binary_array(profiles.take(flat_indices), offsets)
        yield pa.record_batch(
            {"lang": batch["lang"], "used": indices, "values": values}
        )


def _unpack_examples(rows: pa.Table) -> list[Example]:
    return [
        (
            np.frombuffer(indices.as_buffer(), np.uint16),
            np.frombuffer(values.as_buffer(), np.float32),
        )
        for indices, values in zip(rows["used"], rows["values"], strict=True)
    ]


def _compute_centroid(rows: pa.Table) -> pa.Table:
    """Compute the L2-normalized centroid of one language's examples."""
    total = np.zeros(_NUM_FEATURES)
    for indices, values in _unpack_examples(rows):
        total[indices] += values
    centroid = (total / np.linalg.norm(total)).astype(np.float32)
    return pa.table({"lang": rows["lang"][:1], "centre": [centroid.tobytes()]})


def _cluster_languages(
    centroids: dict[str, np.ndarray], max_family_size: int
) -> list[tuple[str, ...]]:
    """Cluster languages into families using average linkage on cosine similarity."""
    families = [(lang,) for lang in sorted(centroids)]
    vectors = np.array([centroids[lang] for (lang,) in families]).reshape(
        -1, _NUM_FEATURES
    )
    similarity_sums = vectors @ vectors.T
    sizes = np.ones(len(families), np.int64)
    while np.count_nonzero(sizes) > math.ceil(math.sqrt(len(families))):
        pair_counts = np.triu(
            np.outer(sizes, sizes) * (np.add.outer(sizes, sizes) <= max_family_size), 1
        )
        if not pair_counts.any():
            break
        mean_similarity = np.where(
            pair_counts, similarity_sums / np.maximum(pair_counts, 1), -1
        )
        target, source = np.unravel_index(
            mean_similarity.argmax(), mean_similarity.shape
        )
        similarity_sums[target] += similarity_sums[source]
        similarity_sums[:, target] += similarity_sums[:, source]
        families[target], families[source] = (
            tuple(sorted(families[target] + families[source])),
            (),
        )
        sizes[target], sizes[source] = len(families[target]), 0
    return list(filter(None, families))


def _fit_classifiers(
    examples: DataFrame, tasks: list[_SignsByLabel]
) -> list[np.ndarray]:
    """Fit the SVMs of each training task and return one weight matrix per task."""

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [(name, "ascending") for name in ("lang", "used", "values")]
        )
        task = tasks[rows["contest"][0].as_py()]
        signs = np.array([task[lang] for lang in rows["lang"].to_pylist()])
        weights = fit_calibrated_svms(_unpack_examples(rows), signs, _NUM_FEATURES)
        return pa.table(
            {"contest": rows["contest"][:1], "weights": [weights.tobytes()]}
        )

    task_ids_by_lang = defaultdict(list)
    for task_id, task in enumerate(tasks):
        for lang in filter(task.get, task):
            task_ids_by_lang[lang].append(task_id)
    task_id_expr = f"explode({nested_literal(task_ids_by_lang, 'MAP<STRING, ARRAY<INT>>')}[lang]) AS contest"
    weights_by_task = dict(
        examples.selectExpr("*", task_id_expr)
        .repartitionById(max(len(tasks), 1), "contest")
        .groupBy("contest")
        .applyInArrow(fit, "contest INT, weights BINARY")
        .collect()
    )
    flat_weights = (
        np.frombuffer(weights_by_task.get(n, b""), np.float32)
        for n in range(len(tasks))
    )
    return [weights.reshape(_NUM_FEATURES, -1) for weights in flat_weights]
