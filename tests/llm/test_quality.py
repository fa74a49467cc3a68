"""Test quality counts against a SQL reference, and filtering on synthetic and labelled low-quality text."""

import re

import pytest

from revtide.llm import quality, queries
from revtide.llm.queries_sql import QUALITY_COUNTS_SQL
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_table,
    make_edge_case_documents,
    get_query_plan,
    generate_text,
    read_sample_table,
    sql,
)
from tests.support import assert_same_rows, collect_rows


def with_symbols(text):
    return text.replace(" ", " | ")


def rejected(docs_df):
    return {
        row["doc_id"]: row["failed_rules"]
        for row in collect_rows(quality.evaluate_quality(docs_df))
        if not row["kept"]
    }


def test_sample_results_match_sql_reference_and_labels(spark, data_dir):
    results = queries.quality_verdicts(spark, data_dir).toArrow()
    expected = sql(
        QUALITY_COUNTS_SQL, documents=read_sample_table(data_dir, "documents")
    )
    assert_same_rows(results.select(expected.column_names), expected)
    pass_rate_sql = "SELECT quality, avg(kept::INT) AS kept FROM v NATURAL JOIN l WHERE NOT base_failed GROUP BY 1 ORDER BY 1"
    bad_pass_rate, good_pass_rate = sql(
        pass_rate_sql, v=results, l=read_sample_table(data_dir, "labels")
    )["kept"].to_pylist()
    assert bad_pass_rate < 0.1 and good_pass_rate > 0.99
    assert not any(row["kept"] and row["base_failed"] for row in results.to_pylist())


@pytest.mark.parametrize(
    "texts",
    [[*EDGE_CASE_TEXTS, "a " * 5, "a " * 6, "a b a b a b a c"], []],
    ids=["odd", "empty"],
)
def test_edge_case_counts_match_sql_reference(spark, texts):
    expected = sql(QUALITY_COUNTS_SQL, documents=make_documents_table(enumerate(texts)))
    assert_same_rows(
        quality.evaluate_quality(documents(spark, enumerate(texts))).select(
            expected.column_names
        ),
        expected,
    )


def test_base_check_boundary_values(spark):
    def make_text_with_repeat(n_unique_words):
        return (
            "a b c d e "
            + " ".join(f"w{n}" for n in range(n_unique_words))
            + " a b c d e"
        )

    texts = [
        "a b c d e f g h i",
        "a b c d e f g h i j",
        make_text_with_repeat(39),
        make_text_with_repeat(40),
    ]
    results_df = quality.evaluate_quality(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    expected = [(0, True), (0, False), (10, True), (10, False)]
    assert results_df.select("n_repeat_words", "base_failed").collect() == expected


def test_thresholds_are_computed_per_source(spark):
    rows = [(n, generate_text(n, 200), "en", "books") for n in range(120)]
    rows += [
        (200 + n, with_symbols(generate_text(n, 200)), "en", "tables")
        for n in range(60)
    ]
    rows += [(300 + n, generate_text(n, 200), None, None) for n in range(60)]
    tabular_text = with_symbols(generate_text(999, 200))
    rows += [
        (901, tabular_text, "en", "books"),
        (902, tabular_text, "en", "tables"),
        (903, tabular_text, None, None),
    ]
    failed_rules_by_id = rejected(documents(spark, rows))
    assert (
        failed_rules_by_id.keys() == {901, 903} and "symbols" in failed_rules_by_id[901]
    )


def test_small_source_falls_back_to_language_thresholds(spark):
    rows = [(n, generate_text(n, 200), "en", "books") for n in range(60)]
    failing_text_by_rule = {
        "word_length": generate_text(1, 2000).replace(" ", ""),
        "letters": " ".join(str(10_000 + n) for n in range(200)),
        "repeated_lines": "\nhome page\n".join(
            generate_text(n, 3).replace("\n", " ") for n in range(400)
        ),
    }
    rows += [
        (100 + n, text, "en", "tiny")
        for n, text in enumerate(failing_text_by_rule.values())
    ]
    assert rejected(documents(spark, rows)) == {
        100 + n: rule for n, rule in enumerate(failing_text_by_rule)
    }


@pytest.mark.parametrize("n_sources", [1, 60], ids=["own_fences", "pooled_fences"])
def test_low_quality_duplicates_do_not_loosen_thresholds(spark, n_sources):
    # The low-quality text is synthetic. Its duplicates make up a third of the rows and appear in every source.
    rows = [
        (n, generate_text(n, 200), "en", f"site{n % n_sources}") for n in range(119)
    ]
    rows += [(119, with_symbols(generate_text(119, 200)), "en", "site0")]
    duplicates = [
        (200 + n, with_symbols(generate_text(999, 200)), "en", f"site{n % n_sources}")
        for n in range(60)
    ]
    assert rejected(documents(spark, rows)).keys() == {119}
    assert rejected(documents(spark, rows + duplicates)).keys() == {
        119,
        *range(200, 260),
    }


def test_clean_duplicates_do_not_tighten_thresholds(spark):
    # The tabular texts are synthetic. They are 30% of the source's distinct texts, but 20% of its rows with duplicates.
    rows = [
        (
            n,
            with_symbols(generate_text(n, 200)) if n < 36 else generate_text(n, 200),
            "en",
            "manuals",
        )
        for n in range(120)
    ]
    duplicates = [
        (200 + n, generate_text(999, 200), "en", "manuals") for n in range(60)
    ]
    assert (
        rejected(documents(spark, rows + duplicates))
        == rejected(documents(spark, rows))
        == {}
    )


def test_duplicates_do_not_qualify_small_source_for_own_thresholds(spark):
    # The low-quality text is synthetic.
    rows = [(n, generate_text(n, 200), "en", "books") for n in range(120)]
    rows += [
        (200 + n, with_symbols(generate_text(999, 200)), "en", "tiny")
        for n in range(60)
    ]
    assert rejected(documents(spark, rows)).keys() == set(range(200, 260))


def test_language_with_only_blank_texts_has_no_thresholds(spark):
    assert rejected(documents(spark, [(1, None, "xx", "a"), (2, " ", "xx", "a")])) == {
        1: "",
        2: "",
    }


def test_filter_preserves_columns_and_evaluates_duplicate_ids_independently(spark):
    docs_df = documents(spark, [*make_edge_case_documents(), (100, "short")])
    filtered_df = quality.filter_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df,
        docs_df.where(
            "(text LIKE '%, %' AND length(text) > 200) OR text LIKE '%ΟΔΟΣ%'"
        ),
    )


def test_query_plans_have_no_python_udfs(spark, small_data_dir, capsys):
    docs_df = queries.read_text_table(spark, small_data_dir, "documents")
    for df in (
        quality.measure(docs_df),
        quality.compute_thresholds(quality.measure(docs_df)),
        quality.filter_quality(docs_df),
    ):
        assert not re.search("Python|Pandas|Arrow", get_query_plan(df, capsys))
