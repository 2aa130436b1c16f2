"""Refreshing and typing the history, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from listingflow.operators import history as H

STORED = "record_id string, ad_url string, date_scraped string, price string, mileage string, region string"


def test_refresh_takes_the_last_usable_value_of_each_field(spark):
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    cards = spark.createDataFrame([
        ("a", late, 1, 0, "None", "70"), ("a", early, 2, 0, "90", "60"), ("a", early, 2, 1, "95", None),
        ("b", late, 1, 1, "", None), ("new", late, 1, 2, "5", "5"), (None, late, 1, 3, "1", "1"),
    ], "guid string, fetched_at timestamp, page_id long, pos int, price string, mileage string")
    rows = [
        ("a", "u", "2025-12-01", "100", "50", ""), ("a", "u", "2025-12-01", "100", "50", ""),
        ("b", "v", None, "7", None, None), (None, None, None, "8", "9", None),
    ]
    history = spark.createDataFrame(rows, STORED)
    latest = H.latest_card_values(cards)
    once = H.refresh_history(history, latest)
    fresh = ("a", "u", "2025-12-01", "95", "70", "")
    assert once.columns == history.columns
    assert sorted(map(tuple, once.collect()), key=repr) == sorted([fresh, fresh, *rows[2:]], key=repr)
    assert sorted(H.refresh_history(once, latest).collect(), key=repr) == sorted(once.collect(), key=repr)
    assert [tuple(r) for r in H.price_changes(history, latest).collect()] == [("a", "100", "95")]
    assert H.price_changes(once, latest).count() == 0


def _read(spark, reader, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").coalesce(1)
    return [r.v for r in rows.select("i", reader(rows["t"]).alias("v")).orderBy("i").collect()]


def test_numbers_dates_and_phones(spark):
    numbers = {
        "110.0": 110, "1,968 cc": 1968, "0": 0, "12,34": None, "1.5": None, "99999999999999999999": None, "-4": None,
        "25000 km": 25000, "": None, "٣": None, None: None,
    }
    assert _read(spark, H.whole_number, numbers) == list(numbers.values())
    dates = {
        "2019-07-01": dt.date(2019, 7, 1), "07/2019": dt.date(2019, 7, 1), "13/2019": None, "2019-02-30": None, "2019": None,
        "0000-01-01": None, None: None,
    }
    assert _read(spark, H.registration_date, dates) == list(dates.values())
    assert _read(spark, H.iso_date, ["07/2019", "2020-02-29"]) == [None, dt.date(2020, 2, 29)]
    phones = {"+49 30 555": "+4930555", "4930555.0": "+4930555", "n/a": None, None: None}
    assert _read(spark, H.phone_number, phones) == list(phones.values())


def test_equipment_from_json_and_from_dict_text(spark):
    texts = {
        '{"A": ["x", "y"], "B": "z"}': {"A": ["x", "y"], "B": ["z"]},
        repr({"A": ["driver's seat", 'the "big" one', "a\xa0b", "c\\x41", "it's \"so\""], "B": "z"}):
            {"A": ["driver's seat", 'the "big" one', "a\xa0b", "c\\x41", "it's \"so\""], "B": ["z"]},
        '{"A": ["x"], "B": [], "A": ["y"]}': {"A": ["y"], "B": []},
        "{}": {}, '{"A": ["x"': None, "Radio": None, "": None, None: None,
    }
    assert _read(spark, H.equipment, texts) == list(texts.values())


def test_unreadable_values_are_set_aside(spark):
    names = [*dict.fromkeys(H.TYPED_COLUMNS.values())]
    good = dict.fromkeys(names) | {"record_id": "a", "price": " 5 ", "vehicle_hadAccident": "True"}
    bad = dict.fromkeys(names) | {"record_id": "b", "price": "cheap", "vehicle_hadAccident": "true", "production_year": "old"}
    history = spark.createDataFrame([tuple(r[n] for n in names) for r in (good, bad)], ", ".join(f"{n} string" for n in names))
    first, second = H.typed_history(history).orderBy("record_id").collect()
    assert (first.price, first.had_accident) == (5, True) and (second.price, second.had_accident) == (None, None)
    assert {tuple(r) for r in H.unreadable_values(history).collect()} == {
        ("b", "price", "cheap"), ("b", "vehicle_hadAccident", "true"), ("b", "production_year", "old"),
    }
