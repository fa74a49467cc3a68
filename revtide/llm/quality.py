"""Quality rules with adaptive thresholds per language and source, using only Spark SQL functions.

A word length that is normal for German is unusual for English, and symbols are normal in source code. The quartiles
of each signal are therefore estimated per language and source, and a document is rejected if it is an extreme outlier
within its own group. No fixed percentage is dropped: a group without outliers keeps every document. Exact duplicates
count once towards the quartiles, so a heavily duplicated text cannot skew the thresholds.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    count,
    expr,
    get,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from revtide.llm.frames import (
    document_key,
    filter_by_keys,
    join_lookup,
    text_or_empty,
    with_doc_id,
)
from revtide.sources.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 5

# The base check is the same for every group. It rejects texts that are too short to evaluate or too repetitive.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Tukey's outer fences lie this many interquartile ranges beyond the quartiles.
FENCE_IQR_MULTIPLIER = 3.0

# A source with fewer distinct texts than this falls back to the quartiles of its language.
MIN_GROUP_DOCUMENTS = 50

# A KLL sketch of this size takes about 20 KB, and its quartiles have a rank error under 0.5%.
SKETCH_SIZE = 800

# Each group's sketches are pre-aggregated into this many buckets before the final merge.
SKETCH_MERGE_BUCKETS = 64


@dataclass(frozen=True)
class QualityRule:
    """An outlier rule for one ``signal``, a SQL expression over the columns returned by ``measure``.

    ``min_range`` is a lower bound on the interquartile range, for when nearly all documents have the same value.
    Ratios over few words or lines are noisy, so each document's fences are widened by ``noise / sqrt(units)``.
    """

    name: str
    signal: str
    min_range: float
    noise: float = 0.0
    units: str = "n_words"
    too_low: bool = False
    too_high: bool = False


QUALITY_RULES = (
    QualityRule("length", "ln(n_words)", min_range=1.0, too_low=True),
    QualityRule(
        "word_length",
        "try_divide(word_chars, n_words)",
        min_range=0.2,
        noise=10.0,
        too_low=True,
        too_high=True,
    ),
    QualityRule(
        "letters",
        "try_divide(n_letters, word_chars)",
        min_range=0.02,
        noise=1.5,
        too_low=True,
    ),
    QualityRule(
        "symbols",
        "try_divide(n_symbols, n_words)",
        min_range=0.02,
        noise=0.5,
        too_high=True,
    ),
    QualityRule(
        "repeated_lines",
        "try_divide(n_dup_lines, n_lines)",
        0.08,
        noise=0.5,
        units="n_lines",
        too_high=True,
    ),
)


def measure(docs: DataFrame) -> DataFrame:
    """Compute each row's ``key``, ``group`` (``lang`` and ``source``), ``text_hash`` and the counts the rules use.

    ``n_lines`` counts non-blank lines, ``n_dup_lines`` those that duplicate an earlier line, and ``n_repeat_words``
    the words covered by any 5-gram that occurs more than once in the text.
    """
    text = text_or_empty()
    nested_stats = docs.select(
        document_key("lang", "source").alias("key"),
        struct("lang", "source").alias("group"),
        xxhash64(text).alias("text_hash"),
        _evaluate_once(regexp_extract_all(text, lit(WORD), 0), _word_stats).alias(
            "words"
        ),
        _evaluate_once(
            F.filter(split(text, "\n"), lambda line: line.rlike(WORD)), _line_stats
        ).alias("lines"),
        regexp_count(text, lit(SYMBOL)).alias("n_symbols"),
        length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")).alias("n_letters"),
    )
    counts = nested_stats.select(
        "key", "group", "text_hash", "words.*", "lines.*", "n_symbols", "n_letters"
    )
    return counts.withColumns(
        {name: col(name).cast("long") for name in counts.columns[3:]}
    )


def compute_thresholds(
    metrics: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute the ``fences`` of each ``group``: a ``low`` and a ``high`` threshold per rule name.

    Texts are deduplicated within each source, including when counting towards ``min_documents``. They are also
    deduplicated across the sources of a language, so each language is sketched separately rather than by merging the
    sketches of its sources.
    """
    signals = [expr(rule.signal).cast("double") for rule in rules]
    doc_signals = metrics.select("group", "text_hash", array(*signals).alias("signals"))
    language = struct("group.lang").alias("language")
    by_source = _compute_group_fences(doc_signals, rules)
    by_language = _compute_group_fences(
        doc_signals.withColumn("group", language), rules
    )
    source_fences = materialize(
        by_source.select("group", language, "documents", col("fences").alias("own"))
    )
    language_fences = by_language.select(
        col("group").alias("language"), col("fences").alias("pooled")
    )
    fences = when(col("documents") >= min_documents, col("own")).otherwise(
        col("pooled")
    )
    return join_lookup(source_fences, language_fences, "language", "group").select(
        "group", fences.alias("fences")
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return the counts and quality check results for each row of ``docs``, which also needs ``lang`` and ``source``.

    ``failed_rules`` is a comma-separated list of the rules for which the row is an outlier. ``kept`` is true if there
    are none and ``base_failed`` is false. Null and empty texts have counts of 0 and fail the base check. A null
    language or source forms its own group. A value exactly on a fence passes, and duplicate rows are preserved.
    """
    return with_doc_id(_apply_quality_rules(docs, rules, min_documents))


def filter_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with their columns unchanged."""
    rejected = _apply_quality_rules(docs, rules, min_documents).filter(~col("kept"))
    return filter_by_keys(docs, rejected, "anti", "lang", "source")


def _apply_quality_rules(
    docs: DataFrame, rules: Sequence[QualityRule], min_documents: int
) -> DataFrame:
    metrics = materialize(measure(docs))
    with_fences = join_lookup(
        metrics, compute_thresholds(metrics, rules, min_documents), "group", "key"
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    failed_rules = concat_ws(
        ",", *(when(_is_outlier(rule), rule.name) for rule in rules)
    )
    result_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & (failed_rules == ""),
        "failed_rules": failed_rules,
    }
    return with_fences.withColumns(result_cols).drop("group", "text_hash", "fences")


def _compute_group_fences(
    doc_signals: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Compute the number of distinct ``documents`` in each ``group`` and the ``fences`` for their ``signals``.

    The narrow rows are deduplicated map-side before the shuffle, and the sketches are merged by bucket and then by
    group. This avoids skew from a text or a source that appears in every partition.
    """
    sketch_cols = [f"sketch_{rule.name}" for rule in rules]
    sketches = [
        kll_sketch_agg_double(col("signals")[i], SKETCH_SIZE).alias(name)
        for i, name in enumerate(sketch_cols)
    ]
    merged_sketches = [
        kll_merge_agg_double(name, SKETCH_SIZE).alias(name) for name in sketch_cols
    ]
    fences = struct(
        *(
            _iqr_fences(rule, col(name)).alias(rule.name)
            for rule, name in zip(rules, sketch_cols)
        )
    )

    buckets = (
        doc_signals.distinct()
        .withColumn("lane", spark_partition_id() % SKETCH_MERGE_BUCKETS)
        .groupBy("group", "lane")
    )
    by_bucket = buckets.agg(count("*").alias("documents"), *sketches)
    by_group = by_bucket.groupBy("group").agg(
        F.sum("documents").alias("documents"), *merged_sketches
    )
    return by_group.select("group", "documents", fences.alias("fences"))


def _iqr_fences(rule: QualityRule, sketch: Column) -> Column:
    has_values = kll_sketch_get_n_double(sketch) > 0
    quartiles = when(
        has_values, kll_sketch_get_quantile_double(sketch, lit([0.25, 0.75]))
    )
    margin = FENCE_IQR_MULTIPLIER * greatest(
        quartiles[1] - quartiles[0], lit(rule.min_range)
    )
    return struct(
        (quartiles[0] - margin).alias("low"), (quartiles[1] + margin).alias("high")
    )


def _is_outlier(rule: QualityRule) -> Column:
    signal = expr(rule.signal)
    fences = col("fences")[rule.name]
    tolerance = try_divide(lit(rule.noise), sqrt(rule.units))
    return ((signal < fences["low"] - tolerance) & rule.too_low) | (
        (signal > fences["high"] + tolerance) & rule.too_high
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``. Inlined in a lambda, it is recomputed per element."""
    return transform(array(value), func)[0]


def _word_stats(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    windows = transform(
        starts,
        lambda start: concat_ws(" ", *(words[start + i] for i in range(WINDOW_WORDS))),
    )
    return struct(
        size(words).alias("n_words"),
        length(array_join(words, "")).alias("word_chars"),
        when(size(words) > WINDOW_WORDS, _evaluate_once(windows, _count_repeated_words))
        .otherwise(0)
        .alias("n_repeat_words"),
    )


def _line_stats(lines: Column) -> Column:
    n_lines = size(lines)
    return struct(
        n_lines.alias("n_lines"),
        (n_lines - size(array_distinct(lines))).alias("n_dup_lines"),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows, which sorting makes adjacent.

    Most texts have no duplicates, so a cheaper hash-based check runs first to skip the sort.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                get(sorted_windows, i - 1)["words"], get(sorted_windows, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(lit(WINDOW_WORDS), start - get(starts, i - 1)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed_windows = transform(
        windows, lambda words, start: struct(words.alias("words"), start.alias("start"))
    )
    n_covered = _evaluate_once(
        _evaluate_once(sort_array(indexed_windows), find_duplicate_starts),
        count_covered_words,
    )
    return when(size(array_distinct(windows)) < size(windows), n_covered).otherwise(0)
