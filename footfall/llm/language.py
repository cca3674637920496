"""Two-stage language identification: predict the family, then the language within it.

Both stages use majority voting over one-vs-one linear SVMs. A classifier for two related
languages is trained on that pair only, so its weights focus on the features that separate them.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    pmod,
    row_number,
    xxhash64,
)

from footfall.llm.arrays import to_list_array
from footfall.llm.linear_svm import N_FEATURES, Features, fit_svm
from footfall.llm.tasks import map_groups, map_texts, sanitize_text
from footfall.storage.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MAX_MODEL_BYTES = 512 * 2**20

# ISO 639-1 codes by language family. Unlisted languages fall into the "other" family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "balto-slavic": "be bg bs cs hr lt lv mk pl ru sk sl sr uk",
    "celtic": "br cy ga gd",
    "indo-iranian": "bn fa gu hi ku mr ne pa ps si ur",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv mg ms su tl",
}

_FAMILY_BY_LANGUAGE = {
    code: family for family, codes in FAMILIES.items() for code in codes.split()
}
_WEIGHT_DTYPE = np.dtype("<f4")
# Keep chunks small: feature extraction expands each character into several 64-bit values.
_CHUNK_BYTES = 2**18
# Sigmoid slope that maps a margin to a confidence. The training target margin of 1 maps to 0.95.
_STEEPNESS = 3.0
_ALL_FAMILIES = ""


def get_language_family(lang: str) -> str:
    """Return the family of a language tag such as 'de' or 'pt-BR'."""
    return _FAMILY_BY_LANGUAGE.get(
        lang.lower().replace("_", "-").partition("-")[0], "other"
    )


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages by family, and SVM weights keyed by (scope, positive, negative class)."""

    families: Mapping[str, Sequence[str]]
    machines: Mapping[tuple[str, str, str], np.ndarray]

    def _vote(self, features: Features, scope: str, classes: Sequence[str]):
        """Return each text's top-voted class index and a confidence from its minimum margin."""
        shape = (len(classes), len(features.filled))
        votes = np.zeros(shape)
        min_margins = np.full(shape, np.inf)
        for pos, neg in combinations(range(len(classes)), 2):
            margins = features.margins(self.machines[scope, classes[pos], classes[neg]])
            for class_idx, class_margins in ((pos, margins), (neg, -margins)):
                votes[class_idx] += class_margins > 0
                min_margins[class_idx] = np.minimum(
                    min_margins[class_idx], class_margins
                )
        confidence = (1 + np.tanh(_STEEPNESS * min_margins / 2)) / 2
        predictions = np.argmax(votes + confidence / 2, axis=0)
        return predictions, confidence[predictions, np.arange(len(predictions))]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language of each text and a confidence from 0 to 1."""
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.families:
            return langs, scores
        features = Features.of(texts)
        family_preds, family_scores = self._vote(
            features, _ALL_FAMILIES, list(self.families)
        )
        for family_idx, (family, family_langs) in enumerate(self.families.items()):
            mask = features.filled & (family_preds == family_idx)
            lang_preds, lang_scores = self._vote(
                features.take(mask), family, family_langs
            )
            langs[mask] = np.array(family_langs, object)[lang_preds]
            scores[mask] = family_scores[mask] * lang_scores
        return langs, scores


def _sample_training_features(
    labelled_df: DataFrame, sample_per_language: int
) -> DataFrame:
    """Featurise up to ``sample_per_language`` distinct texts per language, ranked by text hash."""
    labelled_df = labelled_df.select(
        "doc_id", col("lang").cast("string"), sanitize_text()
    )
    labelled_df = labelled_df.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    lang_counts_df = materialize(
        labelled_df.groupBy("lang").agg(count("*").alias("size"))
    )
    if lang_counts_df.count() > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")

    def featurise(chunk):
        features = Features.of(chunk["text"])
        arrays = features.indices.astype(np.int32), features.values.astype(np.float32)
        return (
            chunk["lang"],
            chunk["lot"],
            *(to_list_array(array, features.bounds) for array in arrays),
        )

    sampled_df = (
        labelled_df.join(broadcast(lang_counts_df), "lang")
        .filter(pmod(xxhash64("doc_id", "text"), "size") < 2 * sample_per_language)
        .select("lang", xxhash64("text").alias("lot"), "text")
    )
    schema = "lang string, lot bigint, indices array<int>, values array<float>"
    deduplicated_df = map_texts(
        sampled_df, featurise, schema, _CHUNK_BYTES
    ).dropDuplicates(["lang", "lot"])
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    return deduplicated_df.withColumn("rank", rank).filter(
        col("rank") <= sample_per_language
    )


def fit_language_model(
    labelled_df: DataFrame, sample_per_language: int = 1000, cost: float = 10.0
) -> LanguageModel:
    """Train on the rows of ``labelled_df`` (doc_id, text, lang) that have a label and a letter.

    Each classifier is trained in its own task, on at most ``sample_per_language`` untruncated
    texts per class. doc_id is only used for sampling, and duplicate texts count once.
    """
    sample_df = materialize(_sample_training_features(labelled_df, sample_per_language))
    families = defaultdict(list)
    for lang in sorted(
        row.lang for row in sample_df.select("lang").distinct().collect()
    ):
        families[get_language_family(lang)].append(lang)
    scopes = {
        family: {lang: [lang] for lang in langs} for family, langs in families.items()
    }
    scopes[_ALL_FAMILIES] = families
    class_pairs = [
        (scope, *pair) for scope in scopes for pair in combinations(scopes[scope], 2)
    ]
    if len(class_pairs) * N_FEATURES * _WEIGHT_DTYPE.itemsize > MAX_MODEL_BYTES:
        raise ValueError(f"{len(class_pairs)} machines are too many to broadcast")

    assignments_df = labelled_df.sparkSession.createDataFrame(
        [
            (
                pair_idx,
                lang,
                sign,
                -(-sample_per_language // len(scopes[scope][class_name])),
            )
            for pair_idx, (scope, pos, neg) in enumerate(class_pairs)
            for class_name, sign in ((pos, 1), (neg, -1))
            for lang in scopes[scope][class_name]
        ],
        "contest int, lang string, sign int, places int",
    )

    def train_classifier(rows):
        rows = rows.sort_by([("lang", "ascending"), ("rank", "ascending")])
        arrays = (
            rows[name].to_numpy(zero_copy_only=False) for name in ("indices", "values")
        )
        weights = fit_svm(list(zip(*arrays)), rows["sign"].to_numpy(), cost)
        return rows["contest"][:1], [weights.astype(_WEIGHT_DTYPE).tobytes()]

    training_df = sample_df.join(broadcast(assignments_df), "lang").filter(
        col("rank") <= col("places")
    )
    weight_rows = map_groups(
        training_df, ["contest"], train_classifier, "contest int, weights binary"
    ).collect()
    classifiers = {
        class_pairs[pair_idx]: np.frombuffer(weights, _WEIGHT_DTYPE)
        for pair_idx, weights in weight_rows
    }
    return LanguageModel(dict(families), classifiers)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row of ``docs_df`` (doc_id, text) from its text alone.

    Returns doc_id, lang_pred and score. Null texts and texts without letters get 'und' with score
    0, as do all texts if the model had no training data. Texts are never truncated. Ties are broken
    by the larger minimum margin, then by language sort order. There is one output row per input
    row, including duplicates and rows with a null id. Other columns are ignored.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs_df.select("doc_id", sanitize_text()),
        lambda chunk: (chunk["doc_id"], *broadcast_model.value.predict(chunk["text"])),
        "doc_id bigint, lang_pred string, score double",
        _CHUNK_BYTES,
    )
