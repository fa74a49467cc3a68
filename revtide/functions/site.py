"""Build and parse the URLs of the monthly revenue listings."""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    format_string,
    lit,
    regexp_extract,
    struct,
)

from revtide.functions.months import month_of, period_to_month, year_of
from revtide.functions.text import ColumnOrName, as_column

# Placeholders: host, market, year, month and suffix. Uses ROC years (1912 is year 1); year and month are unpadded.
URL_FORMAT = "%s/nas/t21/%s/t21sc03_%s_%s_%s.html"
ROC_YEAR_OFFSET = 1911


@dataclass(frozen=True)
class Site:
    """Listing locations. The first host is preferred; if a code is in several markets, the last takes precedence."""

    hosts: tuple[str, ...] = ("https://filings.example", "https://mirror.example")
    markets: tuple[str, ...] = ("sii", "otc")
    suffixes: tuple[str, ...] = ("0", "1")

    def listings(self) -> Column:
        """Return every market, host and suffix combination for a month's listings, as an array of structs."""
        field_names = ("market_rank", "market", "host_rank", "host", "suffix")
        combinations = product(
            enumerate(self.markets), enumerate(self.hosts), self.suffixes
        )
        rows = ((*market, *host, suffix) for market, host, suffix in combinations)
        return array(
            *(
                struct(
                    *(lit(value).alias(name) for name, value in zip(field_names, row))
                )
                for row in rows
            )
        )

    def market_rank(self, market: ColumnOrName) -> Column:
        return _index_of(self.markets, market)

    def is_listing_url(self, url: ColumnOrName) -> Column:
        return as_column(url).rlike(self._url_pattern())

    def url_parts(self, url: ColumnOrName) -> dict[str, Column]:
        """Extract ``date``, ``market``, ``suffix`` and ``host_rank`` from a listing URL."""
        host, market, year, month, suffix = (
            regexp_extract(url, self._url_pattern(), group) for group in range(1, 6)
        )
        period = (
            (year.try_cast("int") + ROC_YEAR_OFFSET) * 12 + month.try_cast("int") - 1
        )
        return {
            "date": period_to_month(period),
            "market": market,
            "suffix": suffix,
            "host_rank": _index_of(self.hosts, host),
        }

    def _url_pattern(self) -> str:
        groups = (
            _regex_alternation(self.hosts),
            _regex_alternation(self.markets),
            "([0-9]{2,3})",
            "([1-9]|1[0-2])",
            _regex_alternation(self.suffixes),
        )
        return rf"\A{re.escape(URL_FORMAT) % groups}\z"


DEFAULT_SITE = Site()


def listing_url(
    host: ColumnOrName, market: ColumnOrName, month: ColumnOrName, suffix: ColumnOrName
) -> Column:
    return format_string(
        URL_FORMAT,
        host,
        market,
        year_of(month) - ROC_YEAR_OFFSET,
        month_of(month),
        suffix,
    )


def _regex_alternation(choices: tuple[str, ...]) -> str:
    return f"({'|'.join(map(re.escape, choices))})"


def _index_of(choices: tuple[str, ...], value: ColumnOrName) -> Column:
    return (array_position(lit(list(choices)), as_column(value)) - 1).cast("int")
