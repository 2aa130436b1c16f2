"""Maintaining the history table: refreshing stored adverts and typing the all-text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.functions.html import strip_ws
from listingflow.functions.values import spread_nulls

#: Card values that say nothing about the advert.
NO_VALUE = ("", "None", "null")

WHOLE_NUMBER = r"^([0-9]++|[0-9]{1,3}(?:,[0-9]{3})++)(?:\.0++)?(?:\s*+(?:km|cc|kg))?$"
ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MONTH_AND_YEAR = r"^([0-9]{2})/(?!0000)([0-9]{4})$"
NUMBERS = ("price", "mileage", "kw", "hp", "cylinders_volume", "weight")
UNCHANGED = ("record_id", "make_orig", "model_orig")
#: Typed column to the text column that it is read from, in output order.
TYPED_COLUMNS = {
    "record_id": "record_id", "date_scraped": "date_scraped", "make_orig": "make_orig", "model_orig": "model_orig",
    "price": "price", "mileage": "mileage", "first_registration": "production_year", "kw": "kw", "hp": "hp",
    "cylinders_volume": "cylinders_volume", "weight": "weight", "had_accident": "vehicle_hadAccident",
    "seller_phone": "seller_phone", "options": "options",
}


# Refresh ------------------------------------------------------------------------------------

def latest_card_values(cards: DataFrame) -> DataFrame:
    """(guid, new_price, new_mileage): the last usable value of each, which may come from different cards.

    Cards are ordered by fetched_at, then page_id, then pos.
    """
    order = F.struct("fetched_at", "page_id", "pos")

    def last(name: str) -> Column:
        usable = F.col(name).isNotNull() & ~F.col(name).isin(*NO_VALUE)
        return F.max_by(name, F.when(usable, order)).alias("new_" + name)

    return cards.where(F.col("guid").isNotNull()).groupBy("guid").agg(last("price"), last("mileage"))


def _with_latest(history: DataFrame, latest: DataFrame) -> DataFrame:
    keyed = history.withColumn("_key", spread_nulls(F.col("record_id"), "ad_url", "date_scraped"))
    return keyed.join(latest, keyed["_key"] == latest["guid"], "left").drop("_key", "guid")


def refresh_history(history: DataFrame, latest: DataFrame) -> DataFrame:
    """The whole history with the prices and mileages of ``latest_card_values``; no row is added or dropped."""
    return _with_latest(history, latest).withColumns({
        name: F.coalesce("new_" + name, name) for name in ("price", "mileage")
    }).select(*history.columns)


def price_changes(history: DataFrame, latest: DataFrame) -> DataFrame:
    """(record_id, old_price, new_price) of the stored adverts whose price a refresh changes."""
    changed = F.col("new_price").isNotNull() & ~F.col("new_price").eqNullSafe(F.col("price"))
    return _with_latest(history, latest).where(changed).select(
        "record_id", F.col("price").alias("old_price"), "new_price"
    ).distinct()


# Types --------------------------------------------------------------------------------------

def whole_number(text: Column) -> Column:
    """'110.0' as 110 and '1,968 cc' as 1968; null if the text is no whole number or beyond bigint."""
    digits = F.regexp_extract(text, WHOLE_NUMBER, 1)
    return F.replace(digits, F.lit(","), F.lit("")).try_cast("bigint")


def iso_date(text: Column) -> Column:
    """A real date written yyyy-MM-dd, else null."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def registration_date(text: Column) -> Column:
    """A date, or MM/yyyy as the first day of that month."""
    return F.coalesce(iso_date(text), iso_date(F.regexp_replace(text, MONTH_AND_YEAR, "$2-$1-01")))


def phone_number(text: Column) -> Column:
    """'+' and the ASCII digits, without the '.0' of a number once stored as a float; null without a digit."""
    digits = F.regexp_replace(F.regexp_replace(text, r"\.0$", ""), "[^0-9]", "")
    return F.when(digits != "", F.concat(F.lit("+"), digits))


def equipment(text: Column) -> Column:
    """Equipment group to its items, from JSON object text or the same object as Python dict text.

    A single text becomes a list of one. Of a repeated group, the last one's items stay. A single text
    that is itself a JSON list is read as that list.
    """
    # Python writes some characters as \x and two hex digits, JSON as \u and four.
    as_json = F.regexp_replace(text, r"(?<!\\)((?:\\\\)*+)\\x([0-9a-f]{2})", r"$1\\u00$2")
    options = {"allowBackslashEscapingAnyCharacter": "true"}
    groups = F.map_entries(F.from_json(F.when(text.rlike(r"^\{[\s\S]*+(?<=\})$"), as_json), "map<string,string>", options))
    last = F.filter(groups, lambda g, i: ~F.exists(F.slice(groups, i + 2, F.size(groups)), lambda x: x["key"] == g["key"]))

    def items(value: Column) -> Column:
        listed = F.when(value.startswith("["), F.from_json(value, "array<string>"))
        return F.coalesce(listed, F.when(value.isNotNull(), F.array(value)))

    return F.map_from_entries(F.transform(last, lambda g: F.struct(g["key"], items(g["value"]))))


def _typed(column: str) -> Column:
    text = F.col(TYPED_COLUMNS[column])
    if column in UNCHANGED:
        return text
    text = strip_ws(text)
    if column in NUMBERS:
        return whole_number(text)
    return {
        "date_scraped": iso_date, "first_registration": registration_date, "seller_phone": phone_number,
        "had_accident": lambda t: F.when(t == "True", True).when(t == "False", False), "options": equipment,
    }[column](text)


def typed_history(history: DataFrame) -> DataFrame:
    """One typed row for each stored row; null or unreadable text gives null."""
    return history.select(*[_typed(c).alias(c) for c in TYPED_COLUMNS])


def unreadable_values(history: DataFrame) -> DataFrame:
    """(record_id, column, text) of every stored text that ``typed_history`` can't read."""
    values = [
        F.struct(F.lit(source).alias("column"), F.when(_typed(c).isNull(), F.col(source)).alias("text"))
        for c, source in TYPED_COLUMNS.items() if c not in UNCHANGED
    ]
    return history.select("record_id", F.inline(F.array(*values))).where("text IS NOT NULL")
