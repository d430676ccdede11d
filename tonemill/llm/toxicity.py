"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    left,
    lit,
    log,
    pmod,
    posexplode,
    transform,
    xxhash64,
)

from tonemill.functions.hashing import DEFAULT_SEED, random_bits
from tonemill.llm.batches import map_texts
from tonemill.llm.frames import checkpoint_step, unique_column_name
from tonemill.llm.toxicity_features import (
    STEM_LENGTHS,
    STEM_MARKER,
    dense_features,
    plain_words,
)
from tonemill.operators.ordering import top_n_per_group

SAMPLE_ROWS = 20_000
MAX_LEXICON_TERMS = 20_000
TREE_PARAMS = {
    "maxIter": 20,
    "maxDepth": 3,
    "stepSize": 0.2,
    "maxBins": 64,
    "minInstancesPerNode": 2,
}

_CALIBRATION_MODULUS = 5
_MIN_TOXIC_TEXTS = 3
_MIN_PRECISION = 0.75
_VOTES_PER_TEXT = 5
_MAX_WORD_LENGTH = 40
_ROWS_PER_TRAINING_TASK = 10_000
_SLICE_BYTES = 4 << 20


def _extract_features(lexicon: Mapping[str, float]) -> Column:
    extract = partial(dense_features, lexicon=lexicon)
    return array_to_vector(
        map_texts("text", lambda: extract, "array<double>", _SLICE_BYTES)
    )


def _with_tree_score(
    df: DataFrame, gbt_model: GBTClassificationModel, features_col: str, output_col: str
) -> DataFrame:
    params = {gbt_model.featuresCol: features_col, gbt_model.probabilityCol: output_col}
    scored = gbt_model.transform(
        df, params | {gbt_model.rawPredictionCol: "", gbt_model.predictionCol: ""}
    )
    return scored.withColumn(output_col, vector_to_array(col(output_col))[1])


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, GBT classifier and calibration model. If ``trees`` is None, every text scores ``toxic_share``."""

    toxic_share: float
    lexicon: Mapping[str, float] | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with the probability that the full ``text`` is toxic.

        Null text is scored as an empty string. Rows are scored independently, so duplicates get the
        same score and empty input returns an empty result.
        """
        if self.trees is None:
            return docs.withColumn("score", lit(self.toxic_share))
        features_col, raw_col, calibrated_col = (
            unique_column_name(docs, name) for name in ("dense", "raw", "calibrated")
        )
        scored = _with_tree_score(
            docs.withColumn(features_col, _extract_features(self.lexicon)),
            self.trees,
            features_col,
            raw_col,
        )
        params = {
            self.calibration.featuresCol: raw_col,
            self.calibration.predictionCol: calibrated_col,
        }
        scored = self.calibration.transform(scored, params)
        return scored.withColumn("score", col(calibrated_col)).drop(
            features_col, raw_col, calibrated_col
        )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    """Sample labelled texts and deduplicate them, so duplicates neither add weight nor leak across folds."""
    valid_labels = labels.filter(col("toxic").isin(0, 1)).select(
        "doc_id", col("toxic").cast("double").alias("label")
    )
    sample = valid_labels.orderBy(
        random_bits(DEFAULT_SEED, "toxicity", "doc_id"), "label"
    ).limit(sample_rows)
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("text", "label")
        .distinct()
    )
    is_calibration = pmod(F.hash("text"), lit(_CALIBRATION_MODULUS)) == 0
    return checkpoint_step(
        texts.withColumns({"text_id": xxhash64("text"), "calibrates": is_calibration})
    )


def _extract_terms(texts: DataFrame) -> DataFrame:
    """Extract each text's distinct words (``kind`` 0) and distinct stems of each length (``kind`` 1 and up)."""

    def extract_stems(length: int) -> Column:
        eligible_words = F.filter("words", lambda word: F.length(word) >= length)
        return transform(
            eligible_words,
            lambda word: concat(left(word, lit(length)), lit(STEM_MARKER)),
        )

    words = array_distinct(map_texts("text", lambda: plain_words, "array<string>"))
    tokenized = texts.select("text_id", "label", words.alias("words"))
    term_arrays = array(
        "words", *(array_distinct(extract_stems(length)) for length in STEM_LENGTHS)
    )
    terms_by_kind = tokenized.select(
        "text_id", "label", posexplode(term_arrays).alias("kind", "terms")
    )
    return terms_by_kind.select(
        "text_id", "label", "kind", explode("terms").alias("term")
    )


def _learn_lexicon(texts: DataFrame) -> dict[str, float]:
    """Learn the words and stems that predict toxicity, using their log odds as the strength.

    Each toxic text contributes only its strongest terms. This keeps benign words out of the lexicon
    when a toxic text has many near-duplicates.
    """
    counts = (
        _extract_terms(texts)
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), count("*").alias("texts"))
    )
    toxic_count = col("toxic")
    clean_count = col("texts") - col("toxic")
    is_predictive = (toxic_count >= _MIN_TOXIC_TEXTS) & (
        toxic_count >= _MIN_PRECISION * col("texts")
    )
    candidates = counts.filter(
        is_predictive & F.length("term").between(1, _MAX_WORD_LENGTH)
    )
    candidates = candidates.select(
        "term", log((toxic_count + 1) / (clean_count + 1)).alias("strength")
    )
    sort_order = [desc("strength"), "term"]
    candidates = candidates.orderBy(*sort_order).limit(MAX_LEXICON_TERMS)
    matched_terms = _extract_terms(texts.filter(col("label") == 1)).join(
        broadcast(candidates), "term"
    )
    top_terms = top_n_per_group(
        matched_terms, ["text_id", "kind"], sort_order, _VOTES_PER_TEXT, "rank"
    )
    return dict(sorted(top_terms.select("term", "strength").distinct().collect()))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> ToxicityModel:
    """Fit a model on the texts for a deterministic sample of at most ``sample_rows`` rows of ``labels``.

    ``labels`` must have ``doc_id`` and ``toxic`` columns. Rows with a label other than 0 or 1, or with no
    matching document, are ignored, and duplicate texts count once. About 80% of the texts train the lexicon
    and the trees, and the rest are held out for calibration. If the training fold lacks either class, the
    model returns the fraction of toxic texts as a constant score, or 0 if there are no labels.
    """
    texts = _sample_labelled_texts(docs, labels, sample_rows)
    train_df = texts.filter(~col("calibrates"))
    train_count, toxic_share = train_df.agg(
        count("*"), coalesce(avg("label"), lit(0.0))
    ).first()
    if toxic_share in (0, 1):
        return ToxicityModel(toxic_share)
    lexicon = _learn_lexicon(train_df)
    features_df = checkpoint_step(
        texts.select(
            "label", "calibrates", _extract_features(lexicon).alias("features")
        )
    )
    features_df = features_df.coalesce(-(-train_count // _ROWS_PER_TRAINING_TASK))
    gbt_model = GBTClassifier(seed=DEFAULT_SEED, **TREE_PARAMS).fit(
        features_df.filter(~col("calibrates"))
    )
    holdout_df = _with_tree_score(
        features_df.filter("calibrates"), gbt_model, "features", "raw"
    ).select("label", "raw")
    # Anchor points at (0, 0) and (1, 1) keep the calibration curve increasing when a small fold lacks a class.
    anchors_df = docs.sparkSession.range(0, 2, numPartitions=1).select(
        *[col("id").cast("double")] * 2
    )
    return ToxicityModel(
        toxic_share,
        lexicon,
        gbt_model,
        IsotonicRegression(featuresCol="raw").fit(holdout_df.union(anchors_df)),
    )
