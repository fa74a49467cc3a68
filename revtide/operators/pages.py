"""Parse raw listing pages into one revenue figure per company.

All steps up to ``extract_filing_rows`` process each page independently in the scan stage and need no shuffle.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    inline,
    inline_outer,
    least,
    lit,
    min_by,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from revtide.functions.companies import is_company_code
from revtide.functions.markup import CODE_LABEL, decode_page, parse_page_tables
from revtide.functions.numbers import parse_decimal
from revtide.functions.site import DEFAULT_SITE, Site
from revtide.functions.text import empty_to_null
from revtide.operators.skew import (
    broadcast_if_small,
    keep_least,
    repartition_small_scan,
)
from revtide.sources.workspace import materialize

# Maps each output column name to its header label on a listing page.
COLUMN_LABELS = {
    "code": CODE_LABEL,
    "name_zh": "公司名稱",
    "revenue": "當月營收",
    "rev_prev_month": "上月營收",
    "rev_last_year": "去年當月營收",
    "mom_pct": "上月比較增減(%)",
    "yoy_pct": "去年同月增減(%)",
    "cum_revenue": "當月累計營收",
    "cum_last_year": "去年累計營收",
    "cum_yoy_pct": "前期比較增減(%)",
    "note": "備註",
}
TEXT_COLUMNS = ("code", "name_zh", "note")

# Shorter responses are error pages rather than listings.
MIN_PAGE_BYTES = 500

# Spanning cells are expanded in chunks of this many positions, which bounds array size regardless of the span.
POSITION_CHUNK_SIZE = 1024

ROW_POSITION = ("page_id", "table_idx", "row_idx")
LISTING_KEY = ("run_id", "date", "market", "suffix")
FETCH_ORDER = ("host_rank", "suffix", *ROW_POSITION)


def filter_usable_pages(raw_pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return valid listing pages, with the month, market, suffix and host parsed from their URLs."""
    usable_pages = repartition_small_scan(raw_pages, "page_id").filter(
        _has_ok_status() & _is_long_enough() & site.is_listing_url("url")
    )
    url_cols = (value.alias(name) for name, value in site.url_parts("url").items())
    return usable_pages.select("page_id", "run_id", *url_cols, "content")


def decode_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's ``content`` with its ``encoding`` and ``html``."""
    return pages.withColumn("content", decode_page("content")).select(
        *_get_metadata_columns(pages), "content.*"
    )


def extract_table_rows(pages: DataFrame) -> DataFrame:
    """Extract the rows of every HTML table, including nested tables, with their ``cells`` and cell ``ends``."""
    tables = pages.select(
        "page_id", posexplode(parse_page_tables("content")).alias("table_idx", "rows")
    )
    return tables.select("page_id", "table_idx", inline("rows"))


def extract_table_cells(pages: DataFrame) -> DataFrame:
    """Return one row per grid position of every HTML table. A spanning cell repeats at each position it covers."""
    cells = (
        extract_table_rows(pages)
        .select("*", posexplode("cells").alias("cell", "cell_text"))
        .dropna(subset="cell_text")
    )
    first_pos = _cell_start_position(col("cell"), "ends")
    last_pos = _cell_start_position(col("cell") + 1, "ends") - 1
    chunks = cells.withColumns(
        {
            "last": last_pos,
            "first": explode(sequence(first_pos, last_pos, lit(POSITION_CHUNK_SIZE))),
        }
    )
    positions = sequence(
        "first", least("last", col("first") + POSITION_CHUNK_SIZE - 1)
    ).cast("array<int>")
    return chunks.select(
        *ROW_POSITION, explode(positions).alias("col_idx"), "is_header", "cell_text"
    )


def extract_filing_tables(pages: DataFrame) -> DataFrame:
    """Return one row per revenue table, with its ``header`` and the ``body`` rows below it.

    A page with no revenue table is kept as a single row with a null ``table_idx``.
    """

    def with_header(rows: Column, table_idx: Column) -> Column:
        return struct(
            table_idx.alias("table_idx"),
            _find_header_row(rows).alias("head"),
            rows.alias("rows"),
        )

    tables = transform(parse_page_tables("content"), with_header)
    filing_tables = F.filter(
        tables,
        lambda table: array_contains(table["head"]["cells"], COLUMN_LABELS["revenue"]),
    )
    return pages.select(
        *_get_metadata_columns(pages), inline_outer(filing_tables)
    ).select(
        *_get_metadata_columns(pages),
        "table_idx",
        col("head.cells").alias("header"),
        col("head.ends").alias("header_ends"),
        F.filter("rows", lambda row: row["row_idx"] > col("head.row_idx")).alias(
            "body"
        ),
    )


def extract_filing_rows(
    pages: DataFrame, columns: Collection[str] = tuple(COLUMN_LABELS)
) -> DataFrame:
    """Extract company rows and parse their published columns. Total rows and unparseable rows are dropped."""
    typed_cols = {
        name: empty_to_null(name) if name in TEXT_COLUMNS else _parse_number(name)
        for name in columns
    }
    rows = _extract_labelled_cells(pages, columns).withColumns(typed_cols)
    return rows.filter(is_company_code("code") & col("revenue").isNotNull())


def filing_rejects(raw_pages: DataFrame) -> DataFrame:
    """Return the pages and rows missing from the ``extract_filing_rows`` output, each with a rejection reason.

    Page-level rejects have ``table_idx`` and ``row_idx`` set to -1.
    """
    page_error = when(~_has_ok_status(), "bad_status").when(
        ~_is_long_enough(), "too_short"
    )
    pages = repartition_small_scan(raw_pages, "page_id").select(
        "page_id",
        "run_id",
        page_error.alias("fault"),
        when(page_error.isNull(), col("content")).alias("content"),
    )
    reject_reason = (
        when(col("table_idx").isNull(), coalesce("fault", lit("no_filing_table")))
        .when(col("row_idx").isNull(), None)
        .when(~is_company_code("code"), "bad_code")
        .when(_parse_number("revenue").isNull(), "bad_revenue")
    )
    classified_rows = _extract_labelled_cells(pages, ["code", "revenue"]).select(
        *ROW_POSITION,
        "run_id",
        reject_reason.alias("reason"),
        empty_to_null("code").alias("code_text"),
        empty_to_null("revenue").alias("revenue_text"),
    )
    return classified_rows.dropna(subset="reason").fillna(-1, ["table_idx", "row_idx"])


def summarize_listing_layouts(pages: DataFrame) -> DataFrame:
    """Summarize each distinct listing header with its frequency and the expected columns it is missing."""
    missing_cols = (
        when(array_position("header", label) == 0, name)
        for name, label in COLUMN_LABELS.items()
    )
    return (
        extract_filing_tables(pages)
        .dropna(subset="table_idx")
        .groupBy(
            array_join("header", "|", "").alias("header"),
            concat_ws(",", *missing_cols).alias("missing_columns"),
        )
        .agg(
            count("*").alias("n_tables"),
            F.sum(size("body")).alias("n_rows"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
        )
    )


def summarize_mirror_usage(pages: DataFrame) -> DataFrame:
    """Report the selected host, its row count and the other hosts' row count for each run's non-empty listings."""
    host_counts = (
        extract_filing_rows(pages, ["code", "revenue"])
        .groupBy(*LISTING_KEY, "host_rank")
        .count()
    )
    preferred_host_count = min_by("count", "host_rank")
    return host_counts.groupBy(*LISTING_KEY).agg(
        F.min("host_rank").alias("host_rank"),
        preferred_host_count.alias("n_rows"),
        (F.sum("count") - preferred_host_count).alias("n_ignored"),
    )


def select_preferred_host_rows(pages: DataFrame) -> DataFrame:
    """For each run and listing, keep the filing rows from the highest-priority host that returned any.

    A listing can be very large, so the host is selected by an aggregation and a semi join instead of a window.
    The parsed rows are checkpointed because both steps read them.
    """
    rows = materialize(extract_filing_rows(pages, ["code", "name_zh", "revenue"]))
    preferred_hosts = rows.groupBy(*LISTING_KEY).agg(
        F.min("host_rank").alias("host_rank")
    )
    return rows.join(
        broadcast_if_small(preferred_hosts), preferred_hosts.columns, "left_semi"
    )


def extract_page_revenue(pages: DataFrame) -> DataFrame:
    """Deduplicate ``select_preferred_host_rows`` by run, month, market and company, keeping the first row fetched."""
    deduplicated = keep_least(
        select_preferred_host_rows(pages),
        ["code", "date", "market", "run_id"],
        *FETCH_ORDER,
    )
    return deduplicated.select(
        "run_id",
        "date",
        "market",
        "code",
        "name_zh",
        "revenue",
        "host_rank",
        "suffix",
        "page_id",
    )


def _has_ok_status() -> Column:
    return col("status").eqNullSafe(200)


def _is_long_enough() -> Column:
    return col("content").isNotNull() & (octet_length("content") >= MIN_PAGE_BYTES)


def _get_metadata_columns(pages: DataFrame) -> list[str]:
    return [name for name in pages.columns if name != "content"]


def _find_header_row(rows: Column) -> Column:
    """Return the last header row if it contains the code label, else the first non-header row that starts with it."""
    last_header = try_element_at(F.filter(rows, lambda row: row["is_header"]), lit(-1))
    fallback_headers = F.filter(
        rows, lambda row: ~row["is_header"] & (get(row["cells"], 0) == CODE_LABEL)
    )
    return when(
        array_contains(last_header["cells"], CODE_LABEL), last_header
    ).otherwise(get(fallback_headers, 0))


def _extract_labelled_cells(pages: DataFrame, columns: Collection[str]) -> DataFrame:
    """Extract the text of the given columns from each body row. Header positions are resolved once per table."""
    positions = (
        _cell_start_position(
            array_position("header", COLUMN_LABELS[name]) - 1, "header_ends"
        )
        for name in columns
    )
    tables = extract_filing_tables(pages).withColumn("positions", array(*positions))

    def with_cell_indices(row: Column) -> Column:
        span_adjusted_indices = transform(
            "positions", lambda position: _cell_index_at(position, row["ends"])
        )
        cell_indices = when(row["ends"].isNull(), col("positions")).otherwise(
            span_adjusted_indices
        )
        return struct(
            row["row_idx"].alias("row_idx"),
            row["cells"].alias("cells"),
            cell_indices.alias("places"),
        )

    rows = tables.select(
        *_get_metadata_columns(pages),
        "table_idx",
        inline_outer(transform("body", with_cell_indices)),
    )
    cells = (
        get("cells", col("places")[i].try_cast("int")).alias(name)
        for i, name in enumerate(columns)
    )
    return rows.select(*_get_metadata_columns(pages), "table_idx", "row_idx", *cells)


def _cell_start_position(cell_idx: Column, ends_col: str) -> Column:
    """Return the first grid position covered by the cell at ``cell_idx``."""
    return coalesce(get(ends_col, cell_idx.cast("int") - 1), cell_idx.cast("bigint"))


def _cell_index_at(position: Column, ends: Column) -> Column:
    """Return the index of the cell covering ``position``, i.e. the number of cells that end at or before it."""
    return when(position >= 0, size(F.filter(ends, lambda end: end <= position)))


def _parse_number(name: str) -> Column:
    return parse_decimal(replace(name, lit(",")))
