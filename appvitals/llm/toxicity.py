"""A toxicity classifier: calibrated gradient-boosted trees over a few dense features.

The features measure lexicon matches, their proximity to second-person pronouns, capitalization,
punctuation and obfuscation. The lexicon is also learned. The trees are trained on out-of-fold
lexicon features to prevent target leakage.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.llm.arrays import (
    run_start_mask,
    flatten_bytes,
    ngram_hashes,
    reduce_groups,
    text_chunks,
    dictionary_encode_words,
)
from appvitals.llm.boosting import CalibratedForests
from appvitals.llm.documents import text_or_empty, transform_preserving_columns
from appvitals.llm.lexicon import (
    HOMOGLYPHS,
    Lexicon,
    TermTable,
    normalize_words,
    replace_homoglyphs,
)
from appvitals.llm.storage import materialize_table
from appvitals.llm.training import labelled_sample

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = (
    *("you", "your", "yours", "yourself", "you're", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine", "euch"),
    *("tu", "te", "toi", "ton", "tes", "vous", "votre"),
    *("tú", "tus", "usted", "ustedes", "vosotros"),
)

# Common insults in the same four languages, sorted alphabetically within each language.
INSULTS = (
    *(
        "asshole",
        "bastard",
        "bitch",
        "cretin",
        "disgusting",
        "dumb",
        "dumbass",
        "fool",
        "idiot",
    ),
    *(
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "pathetic",
        "scum",
        "scumbag",
        "stupid",
        "worthless",
    ),
    *(
        "abschaum",
        "arschloch",
        "bescheuert",
        "blöd",
        "depp",
        "dumm",
        "dummkopf",
        "erbärmlich",
    ),
    *(
        "mistkerl",
        "schlampe",
        "schwachkopf",
        "trottel",
        "versager",
        "vollidiot",
        "widerlich",
    ),
    *(
        "abruti",
        "connard",
        "connasse",
        "crétin",
        "débile",
        "enfoiré",
        "imbécile",
        "minable",
    ),
    *("ordure", "salaud", "salope", "stupide"),
    *(
        "asqueroso",
        "cabrón",
        "escoria",
        "estúpido",
        "gilipollas",
        "idiota",
        "imbécil",
        "inútil",
    ),
    *("patético", "pendejo", "perdedor", "tonto"),
)

FEATURES = (
    *("core_hits", "core_density", "core_variety", "core_strongest"),
    *("wide_hits", "wide_density", "wide_variety", "wide_strongest"),
    *("second_person_rate", "second_person_proximity"),
    *(
        "capital_rate",
        "shouted_rate",
        "punctuation_rate",
        "exclamation_rate",
        "obfuscation_rate",
    ),
    "words",
)

_FOLDS = 5
_CHUNK_BYTES = 1 << 21

_DISGUISE = f"[{''.join(HOMOGLYPHS)}*#!]"
# Matches a homoglyph or masking character next to a letter, or letters separated by punctuation.
_OBFUSCATED = rf"\pL{_DISGUISE}|{_DISGUISE}\pL|^(\pL[._-]){{2,}}\pL$"


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon and the gradient-boosted trees trained on its features."""

    lexicon: Lexicon
    trees: CalibratedForests

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 15_000,
        max_bytes: int = 1 << 30,
        max_terms: int = 2_000,
        seed_words: Sequence[str] = INSULTS,
    ) -> "ToxicityModel":
        """Train on a `labelled_sample` of at most `max_rows` texts and `max_bytes` bytes.

        Texts stay on the executors; only `max_terms` bits and the features are collected per text.
        The `seed_words` are added to the lexicon only if the labels support them as a group. With
        no labelled texts, every score is 0.
        """
        sample = materialize_table(
            _drop_near_duplicates(labelled_sample(docs, labels, max_rows, max_bytes))
        )
        term_table = TermTable.of(sample, max_terms, seed_words)
        folds = term_table.lots % _FOLDS
        lexicons = [term_table.lexicon(folds != fold) for fold in range(_FOLDS)]
        features_df = sample.mapInArrow(
            partial(_out_of_fold_features, lexicons), "lot long, x array<double>"
        )
        x = (
            features_df.toArrow()
            .sort_by("lot")["x"]
            .combine_chunks()
            .flatten()
            .to_numpy()
        )
        trees = CalibratedForests.fit(
            x.reshape(-1, len(FEATURES)), term_table.positive * 1.0, folds
        )
        return cls(term_table.lexicon(np.ones(len(folds), bool)), trees)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability of label 1 given the full text. Requires no shuffle.

        Null and empty texts are scored as all-zero features. Identical texts get the same score,
        regardless of id. An existing `score` column is overwritten. Empty input produces empty
        output.
        """
        lexicon, trees = self.lexicon, self.trees

        @F.arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(trees.probabilities(features(texts, lexicon)))

        return docs.withColumn(
            "score", predict_toxicity(F.make_valid_utf8(text_or_empty()))
        )

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below `threshold`, with their columns unchanged."""
        is_non_toxic = F.col("score") < threshold
        return transform_preserving_columns(
            docs, lambda df: self.score(df).where(is_non_toxic)
        )


def features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Build the feature matrix, with one row per text and columns in `FEATURES` order."""
    matrix = np.empty((len(texts), len(FEATURES)))
    for chunk in text_chunks(texts, _CHUNK_BYTES):
        columns = _named_features(texts[chunk], lexicon)
        matrix[chunk] = np.column_stack([columns[name] for name in FEATURES])
    return matrix


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Keep one text per MinHash so rare words in heavily duplicated texts do not appear toxic."""

    @F.arrow_udf("long")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        min_hashes = [
            reduce_groups(*ngram_hashes(texts[c], 5), np.minimum)
            for c in text_chunks(texts)
        ]
        return pa.array(np.concatenate(min_hashes).view(np.int64))

    grouped = sample.withColumn("family", compute_minhash("text")).groupBy("family")
    return grouped.agg(F.min(F.struct("lot", "label", "text")).alias("first")).select(
        "first.*"
    )


def _named_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    words, word_ids, offsets = dictionary_encode_words(texts)
    data, word_offsets = flatten_bytes(words)
    normalized = normalize_words(words)
    deobfuscated = replace_homoglyphs(normalized)
    text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    n_words = np.maximum(np.diff(offsets), 1)

    def sum_per_text(word_values: np.ndarray | pa.Array) -> np.ndarray:
        return reduce_groups(
            np.asarray(word_values).astype(np.int64)[word_ids], offsets
        )

    def count_chars(characters: str) -> np.ndarray:
        byte_lookup = np.bincount(list(characters.encode()), minlength=256)
        return sum_per_text(reduce_groups(byte_lookup[data], word_offsets))

    n_bytes = np.maximum(sum_per_text(np.diff(word_offsets)), 1)
    is_second_person = np.asarray(pc.is_in(deobfuscated, pa.array(SECOND_PERSON)))
    columns = {
        "words": np.diff(offsets),
        "second_person_rate": sum_per_text(is_second_person) / n_words,
        "capital_rate": count_chars(ascii_uppercase) / n_bytes,
        "shouted_rate": sum_per_text(pc.utf8_is_upper(words)) / n_words,
        "punctuation_rate": count_chars(punctuation) / n_bytes,
        "exclamation_rate": count_chars("!?") / n_words,
        "obfuscation_rate": sum_per_text(
            pc.match_substring_regex(normalized, _OBFUSCATED)
        )
        / n_words,
    }
    weights = lexicon.weigh(deobfuscated)
    for tier, tier_weights in zip(("core", "wide"), weights.T):
        hits = np.flatnonzero((tier_weights > 0)[word_ids])
        hit_offsets = np.searchsorted(hits, offsets)
        hit_keys = np.sort(text_ids[hits] << 32 | word_ids[hits])
        columns[f"{tier}_hits"] = reduce_groups(
            tier_weights[word_ids[hits]], hit_offsets
        )
        columns[f"{tier}_density"] = columns[f"{tier}_hits"] / n_words
        columns[f"{tier}_variety"] = np.bincount(
            hit_keys[run_start_mask(hit_keys)] >> 32, minlength=len(texts)
        )
        columns[f"{tier}_strongest"] = reduce_groups(
            tier_weights[word_ids[hits]], hit_offsets, np.maximum
        )
    hits = np.flatnonzero(weights.any(axis=1)[word_ids])
    proximity = _pronoun_proximity(
        hits, np.flatnonzero(is_second_person[word_ids]), text_ids
    )
    max_proximity = reduce_groups(proximity, np.searchsorted(hits, offsets), np.maximum)
    return columns | {"second_person_proximity": max_proximity}


def _pronoun_proximity(
    hits: np.ndarray, pronouns: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each hit's inverse word distance to the nearest pronoun in its text, or 0 if none."""
    if len(pronouns) == 0:
        return np.zeros(len(hits))
    next_idx = np.searchsorted(pronouns, hits)
    neighbours = pronouns.take([next_idx - 1, next_idx], mode="clip")
    return (
        (text_ids[neighbours] == text_ids[hits]) / np.maximum(abs(neighbours - hits), 1)
    ).max(axis=0)


def _out_of_fold_features(
    lexicons: Sequence[Lexicon], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold, lexicon in enumerate(lexicons):
            held_out = batch.filter(batch["lot"].to_numpy() % len(lexicons) == fold)
            values = features(held_out["text"], lexicon).ravel()
            x = pa.ListArray.from_arrays(
                np.arange(len(held_out) + 1) * len(FEATURES), values
            )
            yield pa.record_batch({"lot": held_out["lot"], "x": x})
