"""The market that requests are matched with."""

from __future__ import annotations

from motorlens.operators import ingest, recommend
from motorlens.sources.tables import read_table


def test_only_needed_fields_are_moved_and_rows_stay_the_same(spark, small_dir, capsys):
    raw = read_table(spark, small_dir, "raw_listings")
    whole = recommend.market_rows(ingest.listings(raw)).select(*recommend.MARKET_COLUMNS)
    narrow = recommend.market_rows(ingest.listings(raw, fields=recommend.MARKET_FIELDS)).select(*recommend.MARKET_COLUMNS)
    assert sorted(map(repr, narrow.collect())) == sorted(map(repr, whole.collect()))
    capsys.readouterr()
    narrow.explain()
    assert "dealer" not in capsys.readouterr().out
