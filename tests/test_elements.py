"""Elements of pages: nesting, decoding and unfinished markup, on pages made up for the tests."""

from __future__ import annotations

from html.parser import HTMLParser

import pytest
from listingflow.plans import jobs
from listingflow.sources.tables import read_table


class _Outline(HTMLParser):
    """Start tags and attributes as the standard library reads them."""

    def __init__(self):
        super().__init__()
        self.tags = []

    def handle_starttag(self, tag, attrs):
        self.tags.append((tag, {k: v or "" for k, v in attrs}))


def test_market_adverts_are_missed_or_found(spark, tables):
    missed = jobs.missed_stock(spark, tables).collect()
    newest = {r.id for r in jobs.newest_per_search(spark, tables).collect()}
    market = {r.id for r in read_table(spark, tables, "inventory").where(
        "price >= 20000 AND country IN ('D','A','B','E','F','I','L','NL') AND kind = 'C' AND state IN ('N','U') AND NOT damaged"
    ).select("id").collect()}
    ids = [r.id for r in missed]
    assert len(ids) == len(set(ids)) and not newest & set(ids) and newest | set(ids) == market
    assert {r.reason for r in missed} <= {"skipped", "unlisted", "year", "no_search", "over_cap"}
