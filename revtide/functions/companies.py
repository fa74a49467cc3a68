"""Company codes, names and sector groups."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, get, lit, when

from revtide.functions.text import (
    ColumnOrName,
    as_column,
    matches_fully,
    null_to_empty,
    empty_to_null,
)

CODE_PATTERN = "[0-9]{4,6}"


class SectorRule(NamedTuple):
    """A sector belongs to ``group`` if it contains one of ``any_of`` and none of ``none_of``."""

    group: str
    any_of: tuple[str, ...]
    none_of: tuple[str, ...] = ()


# Dashboard groups in display order: memory, foundry, fabless, packaging and test, servers, and other.
SECTOR_RULES = (
    SectorRule("메모리", any_of=("메모리",), none_of=("컨트롤러",)),
    SectorRule("파운드리", any_of=("파운드리", "화합물")),
    SectorRule("팹리스(비메모리)", any_of=("팹리스", "IP", "컨트롤러")),
    SectorRule("후공정(OSAT)", any_of=("OSAT",)),
    SectorRule("AI서버 / EMS", any_of=("서버", "EMS", "ODM")),
)
OTHER_GROUP = "기타"
FAVORITES_GROUP = "★ 즐겨찾기"


def is_company_code(text: ColumnOrName) -> Column:
    return matches_fully(text, CODE_PATTERN)


def group_rank(
    sector: ColumnOrName, rules: Sequence[SectorRule] = SECTOR_RULES
) -> Column:
    """Return the 1-based index of the first rule matching the free-text sector, or ``len(rules) + 1`` if none does."""
    sector = as_column(sector)
    ranks = []
    for rank, rule in enumerate(rules, start=1):
        has_keyword = reduce(
            operator.or_, (sector.contains(keyword) for keyword in rule.any_of)
        )
        matches_rule = reduce(
            operator.and_,
            (~sector.contains(keyword) for keyword in rule.none_of),
            has_keyword,
        )
        ranks.append(when(matches_rule, rank))
    return coalesce(*ranks, lit(len(rules) + 1))


def group_name_for_rank(
    rank: ColumnOrName, rules: Sequence[SectorRule] = SECTOR_RULES
) -> Column:
    """Return the group name for a ``group_rank`` value, or null if the rank is out of range."""
    names = lit([*(rule.group for rule in rules), OTHER_GROUP])
    return get(names, as_column(rank) - 1)


def display_name(name_ko: ColumnOrName, name_zh: ColumnOrName) -> Column:
    return coalesce(empty_to_null(name_ko), null_to_empty(name_zh))


def ticker(code: ColumnOrName, market: ColumnOrName) -> Column:
    """Build the ticker symbol, with suffix ``.TW`` for the main board and ``.TWO`` for all other markets."""
    return concat(code, when(as_column(market) == "sii", ".TW").otherwise(".TWO"))
