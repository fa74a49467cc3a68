"""Watchlist operators. Company codes are matched exactly: nothing is trimmed and leading zeros are significant."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, posexplode, struct, when

from revtide.functions.documents import DocumentSchema
from revtide.operators.skew import keep_greatest, with_rank
from revtide.schemas import API, FACT_COLUMNS

ATTRIBUTE_COLUMNS = ("market", "name_zh", "name_ko", "sector")

WATCHLIST_DOCUMENT_SCHEMA = DocumentSchema(
    fields="comment string",
    array="companies",
    record_fields="code string, market string, name_zh string, name_ko string, sector string",
)


def get_watched_companies(watchlist: DataFrame) -> DataFrame:
    """Deduplicate the watchlist by code, keeping the entire last entry, including its null fields."""
    return keep_greatest(watchlist.dropna(subset="code"), ["code"], "entry_no").select(
        "code", *ATTRIBUTE_COLUMNS
    )


def parse_submitted_entries(files: DataFrame) -> DataFrame:
    """Parse the submitted JSON into one row per entry that has a code, with its ``file_id`` and array index ``pos``."""
    companies = WATCHLIST_DOCUMENT_SCHEMA.records(
        "body", WATCHLIST_DOCUMENT_SCHEMA.parse("body")
    )
    return (
        files.select("file_id", posexplode(companies))
        .select("col.*", "file_id", "pos")
        .dropna(subset="code")
    )


def get_submitted_companies(files: DataFrame) -> DataFrame:
    """Deduplicate the submitted entries by code, keeping the entire last entry."""
    return keep_greatest(parse_submitted_entries(files), ["code"], "file_id", "pos")


def files_to_watchlist(files: DataFrame) -> DataFrame:
    """Convert submitted documents to the ``watchlist`` table schema so that collection can use them directly."""
    ranked_entries = with_rank(parse_submitted_entries(files), ["file_id", "pos"])
    return ranked_entries.select(
        col("rank").cast("bigint").alias("entry_no"), "code", *ATTRIBUTE_COLUMNS
    )


def diff_watchlists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the companies added, removed or changed between two watchlist versions, with the changed fields."""

    def nest_attributes(companies: DataFrame, name: str) -> DataFrame:
        return companies.select("code", struct(*ATTRIBUTE_COLUMNS).alias(name))

    before, after = col("before"), col("after")
    changed_fields = concat_ws(
        ",",
        *(
            when(~before[name].eqNullSafe(after[name]), name)
            for name in ATTRIBUTE_COLUMNS
        )
    )
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(changed_fields != "", "changed")
    )
    return (
        nest_attributes(old, "before")
        .join(nest_attributes(new, "after"), "code", "full")
        .select(
            "code",
            change_type.alias("change"),
            when(change_type == "changed", changed_fields).alias("changed_fields"),
        )
        .dropna(subset="change")
    )


def enrich(records: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Add ``watched``, ``name_ko`` and ``sector`` from the watchlist, plus ``name_zh`` and ``market`` for API records.

    Reduce ``records`` to a few rows per company and month first to avoid a skewed join.
    """
    entries = get_watched_companies(watchlist).select(
        "code", struct(*ATTRIBUTE_COLUMNS).alias("entry")
    )
    entry = col("entry")
    is_from_api = col("origin") == API
    attributes = {
        "name_zh": when(is_from_api, entry["name_zh"]).otherwise(col("name_zh")),
        "market": when(is_from_api, entry["market"]).otherwise(col("market")),
        "name_ko": entry["name_ko"],
        "sector": entry["sector"],
        "watched": entry.isNotNull(),
    }
    return records.join(entries, "code", "left").withColumns(attributes).drop("entry")


def sync_facts(facts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Drop companies that are no longer watched and update the display name and sector of the rest."""
    current_attributes = get_watched_companies(watchlist).select(
        "code", "name_ko", "sector"
    )
    synced = facts.drop("name_ko", "sector").join(current_attributes, "code")
    return synced.select(
        *FACT_COLUMNS, *(name for name in facts.columns if name not in FACT_COLUMNS)
    )
