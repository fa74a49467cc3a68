"""Licence notice detection with a trained paragraph classifier. Scanning uses only Spark SQL functions.

A multinomial logistic regression over binary unigram and bigram features predicts a licence family or ``unknown`` for
each paragraph. Its probabilities are calibrated on held-out wordings. A prediction is confirmed only if the paragraph
also contains most of one of that family's standard notices.
"""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_position,
    array_remove,
    array_sort,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    desc,
    exp,
    explode,
    flatten,
    from_json,
    greatest,
    inline,
    inline_outer,
    lit,
    log,
    lower,
    percentile,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from revtide.llm.frames import document_key, text_or_empty, with_doc_id
from revtide.llm.license_notices import (
    DECLARATION_TEMPLATES,
    STOP_WORDS,
    LICENSE_NAMES,
    NOTICES,
    OTHER_LICENSE_NAMES,
    NEGATIVE_SENTENCES,
)
from revtide.sources.workspace import materialize

UNKNOWN = "unknown"

# A paragraph ends at a blank line, or at a line break after a sentence. Line-wrapped sentences are not split.
PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"

# Limits on the training set and the vocabulary. The latter also bounds the size of the broadcast feature table.
MAX_LABELLED_ROWS = 20_000
MAX_FEATURES = 20_000

# Number of cross-validation folds used for calibration. Rows are assigned to folds by wording.
N_FOLDS = 4

# Fraction of held-out rows without a known licence that may reach the confidence threshold.
FALSE_POSITIVE_RATE = 0.02

# Minimum fraction of a notice's unigrams and bigrams that a paragraph must contain to confirm its family.
MIN_SIMILARITY = 0.6


class LicenseModel(NamedTuple):
    """A fitted classifier and the notices used to confirm its predictions. Class 0 is ``unknown``.

    ``features`` has one row per ``gram``, with its per-class ``weights`` and the indices of the ``notices`` that
    contain it. The ``notices`` field holds each notice's class index and n-gram count.
    """

    classes: list[str]
    intercepts: list[float]
    features: DataFrame
    notices: list[tuple[int, int]]
    min_confidence: float
    held_out_accuracy: float


def build_notice_examples(
    spark: SparkSession,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    license_names: Mapping[str, Sequence[str]] = LICENSE_NAMES,
    copies: int = 16,
) -> DataFrame:
    """Generate training examples with ``text``, ``family`` and the ``wording`` that the text was derived from.

    Every licence name is substituted into every declaration template, and also appears ``copies`` times on its own.
    Notices and negative sentences are repeated as often, mostly with some words dropped or inserted. Single words from
    notices are labelled ``unknown`` unless they are licence names; otherwise any "Apache" or "permission" would be
    classified as a licence. ``wording`` is null except for declarations and negative sentences.
    """
    copy_number = explode(sequence(lit(1), lit(copies)))

    def perturb_word(word: Column, position: Column) -> Column:
        bucket = when(
            col("copy") > copies // 4, pmod(xxhash64("text", "copy", position), lit(20))
        )
        return (
            when(bucket == 0, "")
            .when(bucket == 1, concat(word, lit(" the")))
            .otherwise(word)
        )

    sentences = [
        (text, family, None) for family, texts in notices.items() for text in texts
    ]
    sentences += [(text, UNKNOWN, text) for text in NEGATIVE_SENTENCES]
    sentences = _create_literal_df(
        spark, sentences, "text string, family string, wording string"
    )
    names = [
        (name, family)
        for family, aliases in {**license_names, UNKNOWN: OTHER_LICENSE_NAMES}.items()
        for name in aliases
    ]
    names = _create_literal_df(spark, names, "name string, family string")
    declarations = names.withColumn(
        "wording", explode(lit(list(DECLARATION_TEMPLATES)))
    )
    notice_words = sentences.filter("wording IS NULL").select(
        explode(_tokenize(col("text")))
    )
    augmented_text = array_join(transform(split("text", " "), perturb_word), " ").alias(
        "text"
    )
    return (
        sentences.withColumn("copy", copy_number)
        .select(augmented_text, "family", "wording")
        .union(
            declarations.select(
                replace("wording", lit("{}"), "name"), "family", "wording"
            )
        )
        .union(
            names.withColumn("copy", copy_number).select("name", "family", lit(None))
        )
        .union(
            notice_words.subtract(names.select(lower("name"))).select(
                "*", lit(UNKNOWN), lit(None)
            )
        )
    )


def train_license_model(
    labelled: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    max_rows: int = MAX_LABELLED_ROWS,
) -> LicenseModel:
    """Fit the classifier on up to ``max_rows`` rows of ``text`` and ``family``, sampled by hash.

    A family that is null or not in ``notices`` is treated as ``unknown``. Cross-validation determines the softmax
    temperature, the confidence threshold below which a paragraph is ``unknown`` regardless of its top class, and
    ``held_out_accuracy``. The final model is fitted on all sampled rows.

    Rows with the same ``wording`` (by default, their text) share a fold, so variants of a training example cannot leak
    into the validation set. Rows with a null wording are never held out.
    """
    spark = labelled.sparkSession
    classes = [UNKNOWN, *notices]
    label = greatest(array_position(lit(classes), col("family")) - 1, lit(0)).cast(
        "int"
    )
    fold_key = col("wording") if "wording" in labelled.columns else text_or_empty()
    fold = when(fold_key.isNotNull(), pmod(xxhash64(fold_key), lit(N_FOLDS))).otherwise(
        -1
    )
    examples = labelled.select(xxhash64("*"), label, text_or_empty(), fold).toDF(
        "draw", "label", "text", "fold"
    )
    examples = materialize(
        examples.orderBy("draw")
        .limit(max_rows)
        .withColumn("grams", _informative_ngrams(col("text")))
    )

    notice_texts = [
        (classes.index(family), text)
        for family, texts in notices.items()
        for text in texts
    ]
    notice_texts = _create_literal_df(spark, notice_texts, "label int, text string")
    notice_grams = notice_texts.select(
        "label", _informative_ngrams(col("text"))
    ).collect()
    gram_counts = (
        examples.select(explode("grams").alias("gram")).groupBy("gram").count()
    )
    top_grams = gram_counts.orderBy(desc("count"), "gram").limit(MAX_FEATURES).collect()
    vocabulary = sorted(
        {gram for gram, _ in top_grams}.union(*(grams for _, grams in notice_grams))
    )

    examples = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    ).transform(examples)
    classifier, held_out = _cross_validate(examples, classes)
    temperature, min_confidence, accuracy = _calibrate(held_out)

    weights = (classifier.coefficientMatrix.toArray().T / temperature).tolist()
    notice_indices = [
        [i for i, (_, grams) in enumerate(notice_grams) if gram in grams]
        for gram in vocabulary
    ]
    schema = "gram string, weights array<double>, notices array<int>"
    features = materialize(
        _create_literal_df(
            spark, list(zip(vocabulary, weights, notice_indices)), schema
        )
    )
    intercepts = [
        intercept / temperature
        for intercept in classifier.interceptVector.toArray().tolist()
    ]
    notice_sizes = [(label, len(grams)) for label, grams in notice_grams]
    return LicenseModel(
        classes, intercepts, features, notice_sizes, min_confidence, accuracy
    )


def classify_paragraphs(
    docs: DataFrame, model: LicenseModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return the paragraphs with a predicted licence ``family``, omitting those classified as ``unknown``.

    Each row has the ``doc_id``, the zero-based ``paragraph`` index, the calibrated ``confidence``, the ``similarity``
    to the family's closest notice, and a ``confirmed`` flag for whether that reaches ``min_similarity``. Duplicate
    input rows count once.
    """
    return with_doc_id(_find_license_paragraphs(docs, model, min_similarity))


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return the ``license`` family of each row's best confirmed paragraph, or ``unknown`` if it has none.

    Paragraphs are ranked by highest ``similarity``, then highest ``confidence``, then lowest ``paragraph`` index; all
    three are null if no paragraph is confirmed. ``families`` is a comma-separated list of all confirmed families, and
    ``n_unconfirmed`` counts the predictions that no notice confirms, which warrant manual review. Null and empty texts
    are ``unknown``, and duplicate rows are preserved.
    """
    confirmed = col("confirmed")
    sort_key = struct(
        "similarity", "confidence", -col("paragraph"), "paragraph", "family"
    )
    doc_matches = (
        _find_license_paragraphs(docs, model, min_similarity)
        .groupBy("key")
        .agg(
            F.max(when(confirmed, sort_key)).alias("best"),
            array_sort(collect_set(when(confirmed, col("family")))).alias("families"),
            count_if(~confirmed).alias("n_unconfirmed"),
        )
    )
    return (
        docs.select(document_key().alias("key"))
        .join(doc_matches, "key", "left")
        .select(
            "key.doc_id",
            coalesce("best.family", lit(UNKNOWN)).alias("license"),
            "best.confidence",
            "best.similarity",
            "best.paragraph",
            concat_ws(",", "families").alias("families"),
            coalesce("n_unconfirmed", lit(0)).alias("n_unconfirmed"),
        )
    )


def _find_license_paragraphs(
    docs: DataFrame, model: LicenseModel, min_similarity: float
) -> DataFrame:
    """Classify paragraphs, shuffling only in-vocabulary n-grams. A paragraph without any stays unknown."""
    paragraphs = docs.select(
        document_key().alias("key"),
        split(text_or_empty(), PARAGRAPH_BREAK).alias("paragraphs"),
    )
    paragraphs = paragraphs.select(
        "key", posexplode("paragraphs").alias("paragraph", "text")
    )
    words = paragraphs.select("key", "paragraph", _tokenize(col("text")).alias("words"))
    pairs = words.select("key", "paragraph", inline_outer(_zip_with_next(col("words"))))
    grams = pairs.select(
        "key",
        "paragraph",
        explode(_unigram_and_bigram(col("word"), col("next"))).alias("gram"),
    )
    known_grams = (
        grams.join(broadcast(model.features.select("gram")), "gram", "semi")
        .repartition("key")
        .distinct()
    )

    logits = (
        F.sum(col("weights")[label]) + intercept
        for label, intercept in enumerate(model.intercepts)
    )
    scored = (
        known_grams.join(broadcast(model.features), "gram")
        .groupBy("key", "paragraph")
        .agg(
            array(*logits).alias("logits"),
            flatten(collect_list("notices")).alias("shared"),
        )
    )
    predictions = scored.withColumns(_prediction_columns(col("logits")))
    predictions = predictions.filter(
        (col("predicted") > 0) & (col("confidence") > model.min_confidence)
    )

    def notice_containment(label: Column, index: Column) -> Column:
        overlap = F.size("shared") - F.size(array_remove("shared", index))
        return when(
            label == col("predicted"),
            overlap / lit([max(size, 1) for _, size in model.notices])[index],
        )

    similarity = array_max(
        transform(lit([label for label, _ in model.notices]), notice_containment)
    )
    family = lit(model.classes)[col("predicted")].alias("family")
    matches = predictions.select(
        "key", "paragraph", family, "confidence", similarity.alias("similarity")
    )
    return matches.withColumn("confirmed", col("similarity") >= min_similarity)


def _cross_validate(
    df: DataFrame, classes: list[str]
) -> tuple[LogisticRegressionModel, DataFrame]:
    """Return the model fitted on all rows, and the ``label`` and out-of-fold ``raw`` logits of each held-out row."""

    def fit(train_df: DataFrame) -> LogisticRegressionModel:
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=40
        )
        model = estimator.fit(train_df)
        if model.numClasses < len(classes):
            raise ValueError(
                f"The labelled rows have too few examples of {classes[-1]}."
            )
        return model

    fold_filters = [col("fold") == fold for fold in range(N_FOLDS)]
    held_out = reduce(
        DataFrame.union,
        (
            fit(df.filter(~in_fold)).transform(df.filter(in_fold))
            for in_fold in fold_filters
        ),
    )
    return fit(df), held_out.select(
        "label", vector_to_array("rawPrediction").alias("raw")
    )


def _calibrate(held_out: DataFrame) -> tuple[float, float, float]:
    """Return the temperature that maximizes held-out likelihood, with its confidence threshold and accuracy."""
    grid = held_out.withColumn(
        "temperature", explode(lit([2 ** (step / 4) for step in range(-4, 9)]))
    )
    grid = grid.withColumn(
        "logits", transform("raw", lambda logit: logit / col("temperature"))
    )
    label = col("label")
    predicted = col("predicted")
    logits = col("logits")
    false_positive_score = when(
        label == 0, when(predicted > 0, col("confidence")).otherwise(0.0)
    )
    metrics = (
        grid.withColumns(_prediction_columns(logits))
        .groupBy("temperature")
        .agg(
            greatest(
                percentile(false_positive_score, 1 - FALSE_POSITIVE_RATE), lit(0.5)
            ).alias("min_confidence"),
            avg((predicted == label).cast("double")).alias("accuracy"),
            F.sum(logits[label] - array_max(logits) + log("confidence")).alias(
                "likelihood"
            ),
        )
    )
    best = metrics.orderBy(desc("likelihood"), "temperature").first()
    if best is None:
        raise ValueError(
            "The labelled rows have too few wordings to hold any out for calibration."
        )
    return tuple(best[:3])


def _prediction_columns(logits: Column) -> dict[str, Column]:
    """Return columns for the most likely class and its softmax probability."""
    max_logit = array_max(logits)
    return {
        "predicted": (array_position(logits, max_logit) - 1).cast("int"),
        "confidence": 1
        / aggregate(logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)),
    }


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _zip_with_next(words: Column) -> Column:
    return arrays_zip(
        words.alias("word"), F.slice(words, 2, F.size(words)).alias("next")
    )


def _unigram_and_bigram(word: Column, next_word: Column) -> Column:
    return array(word, concat(word, lit(" "), next_word))


def _informative_ngrams(text: Column) -> Column:
    grams = flatten(
        transform(
            _zip_with_next(_tokenize(text)),
            lambda pair: _unigram_and_bigram(pair["word"], pair["next"]),
        )
    )
    stop_words = split(lit(" ".join(STOP_WORDS)), " ")
    distinct_grams = array_distinct(array_compact(grams))
    return F.filter(
        distinct_grams,
        lambda gram: F.size(array_except(split(gram, " "), stop_words)) > 0,
    )


def _create_literal_df(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from a plan literal. Unlike one built from a Python list, it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.range(0, 1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )
