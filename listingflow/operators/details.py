"""Advert detail pages: embedded listing JSON, description text and the labelled sections.

All extraction is a narrow projection over ``detail_pages``. The JSON is parsed once at the top
level into a map of raw member texts, which both tells a member that is present as ``null`` from
one that is missing and lets each nested object be parsed with its own declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow.config import EQUIPMENT_SECTION, LABEL_MAP, OUTPUT_COLUMNS, SECTIONS
from listingflow.functions import html as H
from listingflow.functions.values import json_flag_text

NEXT_DATA = H.element(
    "script",
    "<(?i:script)(?=[\\s/>])"
    "(?=(?:[^>\"']|\"[^\"]*\"|'[^']*')*?\\s(?i:type)\\s*=\\s*(?:\"application/json\"|'application/json'|application/json(?=[\\s/>])))"
    "(?=(?:[^>\"']|\"[^\"]*\"|'[^']*')*?\\s(?i:id)\\s*=\\s*(?:\"__NEXT_DATA__\"|'__NEXT_DATA__'|__NEXT_DATA__(?=[\\s/>])))"
    "(?:[^>\"']|\"[^\"]*\"|'[^']*')*>",
)
DT = H.element("dt")
DD = H.element("dd")

_S = T.StringType()
ROOT_SCHEMA = T.StructType([
    T.StructField("props", T.StructType([
        T.StructField("pageProps", T.StructType([
            T.StructField("listingDetails", T.MapType(_S, _S)),
        ])),
    ])),
    T.StructField("_corrupt", _S),
])
VEHICLE_FIELDS = (
    "make", "makeId", "model", "modelOrModelLineId", "modelVersionInput", "type", "hsnTsn",
    "mileageInKmRaw", "firstRegistrationDateRaw", "bodyType", "bodyColor", "bodyColorOriginal",
    "upholstery", "upholsteryColor", "numberOfSeats", "numberOfDoors", "rawPowerInKw",
    "rawPowerInHp", "transmissionType", "driveTrain", "gears", "cylinders", "rawDisplacementInCCM",
    "weight", "equipment", "originalMarket", "hadAccident", "hasFullServiceHistory",
    "noOfPreviousOwners",
)
VEHICLE_SCHEMA = T.StructType([T.StructField(f, _S) for f in VEHICLE_FIELDS])
PRICES_SCHEMA = T.StructType([T.StructField("public", T.StructType([T.StructField("priceRaw", _S)]))])
LOCATION_SCHEMA = T.StructType([T.StructField(f, _S) for f in ("countryCode", "zip", "city")])
SELLER_SCHEMA = T.StructType([
    T.StructField("id", _S), T.StructField("type", _S), T.StructField("isDealer", _S),
    T.StructField("companyName", _S),
    T.StructField("links", T.StructType([T.StructField("infoPage", _S)])),
    T.StructField("phones", T.ArrayType(T.StructType([T.StructField("callTo", _S)]))),
])
# Objects whose explicit null makes a listing unusable.
REQUIRED_OBJECTS = ("vehicle", "location", "seller", "prices")
_ENTRY_ARRAY = "array<struct<si:int,section:string,pos:int,label:string,value:string>>"


def embedded_json_text(html: Column) -> Column:
    """Raw text of the last ``script#__NEXT_DATA__`` of type application/json; null if none."""
    scripts = H.all_matches(H.drop_comments(html), NEXT_DATA, 1)
    return F.try_element_at(scripts, F.lit(-1))


def embedded_json(detail_pages: DataFrame) -> DataFrame:
    """(url, json): the embedded listing JSON text of every detail page."""
    return detail_pages.select("url", embedded_json_text(F.col("html")).alias("json"))


def _member(ld: Column, key: str) -> Column:
    return F.try_element_at(ld, F.lit(key))


def with_parsed_listing(df: DataFrame, json_col: str = "_json") -> DataFrame:
    """Parse the JSON text in ``json_col`` into columns ``_ok``, ``_null_object``, ``_ld``, ``_v``,
    ``_prices``, ``_loc``, ``_seller`` and ``_images``.

    ``_ok`` is true when the text parses as a JSON object; ``_null_object`` when one of the
    objects a listing needs is present as an explicit null. Each nested object is parsed once, in
    its own projection, and Catalyst prunes the fields a query does not use.
    """
    root = F.from_json(F.col(json_col), ROOT_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})
    step = df.withColumn("_root", root)
    ld = F.col("_root")["props"]["pageProps"]["listingDetails"]
    null_object = F.lit(False)
    for key in REQUIRED_OBJECTS:
        null_object = null_object | (F.coalesce(F.map_contains_key(ld, key), F.lit(False)) & _member(ld, key).isNull())
    step = step.withColumns({
        "_ok": F.col("_root").isNotNull() & F.col("_root")["_corrupt"].isNull(),
        "_null_object": null_object,
        "_ld": ld,
    }).drop("_root")
    return step.withColumns({
        "_v": F.from_json(_member(F.col("_ld"), "vehicle"), VEHICLE_SCHEMA),
        "_prices": F.from_json(_member(F.col("_ld"), "prices"), PRICES_SCHEMA),
        "_loc": F.from_json(_member(F.col("_ld"), "location"), LOCATION_SCHEMA),
        "_seller": F.from_json(_member(F.col("_ld"), "seller"), SELLER_SCHEMA),
        "_images": F.from_json(_member(F.col("_ld"), "images"), T.ArrayType(_S)),
    })


def listing_columns() -> dict[str, Column]:
    """JSON candidates of the output columns over the columns of ``with_parsed_listing``.

    Values are raw: numbers as their digit text, objects as compact JSON; the usable-value rules
    are applied when sources are merged. The description is still HTML here.
    """
    ld, v, prices, loc, seller = (F.col(c) for c in ("_ld", "_v", "_prices", "_loc", "_seller"))
    model = v["model"]
    return {
        "record_id": _member(ld, "id"),
        "ad_img": F.get(F.col("_images"), 0),
        "make_orig": v["make"],
        "model_orig": F.when(model.isNull() | (model == ""), v["modelVersionInput"]).otherwise(model),
        "model_orig_details": v["modelVersionInput"],
        "price": prices["public"]["priceRaw"],
        "mileage": v["mileageInKmRaw"],
        "production_year": v["firstRegistrationDateRaw"],
        "color_exterior": v["bodyColor"],
        "color_interior": v["upholsteryColor"],
        "location_country_code": loc["countryCode"],
        "location_zip": loc["zip"],
        "location_city": loc["city"],
        "bodystyle": v["bodyType"],
        "transmission": v["transmissionType"],
        "drive_type": v["driveTrain"],
        "gears": v["gears"],
        "kw": v["rawPowerInKw"],
        "hp": v["rawPowerInHp"],
        "cylinders_volume": v["rawDisplacementInCCM"],
        "cylinders_number": v["cylinders"],
        "seats": v["numberOfSeats"],
        "doors": v["numberOfDoors"],
        "bodyColorOriginal": v["bodyColorOriginal"],
        "upholstery": v["upholstery"],
        "weight": v["weight"],
        "options": v["equipment"],
        "description": _member(ld, "description"),
        "seller_id": seller["id"],
        "seller_isDealer": seller["isDealer"],
        "seller_link": seller["links"]["infoPage"],
        "seller_phone": F.get(seller["phones"], 0)["callTo"],
        "source_makeID": v["makeId"],
        "source_modelID": v["modelOrModelLineId"],
        "vehicle_type": v["type"],
        "vehicle_hsnTsn": v["hsnTsn"],
        "vehicle_originalMarket": v["originalMarket"],
        "vehicle_hadAccident": json_flag_text(v["hadAccident"]),
        "vehicle_hasFullServiceHistory": json_flag_text(v["hasFullServiceHistory"]),
        "vehicle_noOfPreviousOwners": v["noOfPreviousOwners"],
        "seller_type": seller["type"],
        "seller_companyName": seller["companyName"],
    }


def _parsed_pages(detail_pages: DataFrame) -> DataFrame:
    return with_parsed_listing(detail_pages.select("url", embedded_json_text(F.col("html")).alias("_json")))


def flatten_listing(detail_pages: DataFrame) -> DataFrame:
    """Record fields of every page whose embedded JSON parses as an object."""
    cols = listing_columns()
    wanted = (
        "record_id", "make_orig", "model_orig", "model_orig_details", "price", "mileage",
        "production_year", "ad_img", "seller_phone",
    )
    return _parsed_pages(detail_pages).where("_ok").select(
        "url", *[cols[c].alias(c) for c in wanted],
        json_flag_text(cols["seller_isDealer"]).alias("seller_isDealer"),
        cols["vehicle_hadAccident"].alias("vehicle_hadAccident"),
    )


def strip_html(detail_pages: DataFrame) -> DataFrame:
    """(url, description): the listing description of every page as plain text.

    Null when the page has no valid embedded JSON or the description is missing or empty.
    """
    parsed = _parsed_pages(detail_pages)
    description = F.when(F.col("_ok"), listing_columns()["description"])
    return parsed.select("url", H.spaced_text_of(description).alias("description"))


def _section_content(clean: Column, section: str) -> Column:
    # An absent section and an empty one both give no pairs, so no presence test is needed.
    start = H.open_tag_with_attr("section", "data-cy", section)
    return F.regexp_extract(clean, H.element("section", start), 1)


def _placed(si: int):
    """An entry of section ``si`` from a pair of HTML fragments and its position."""
    def build(p: Column, pos: Column) -> Column:
        return F.struct(
            F.lit(si).alias("si"), F.lit(SECTIONS[si]).alias("section"), pos.alias("pos"),
            p["dt"].alias("label"), p["dd"].alias("value"),
        )
    return build


def with_section_entries(df: DataFrame, name: str = "_entries", html_col: str = "html") -> DataFrame:
    """Add column ``name``: (si, section, pos, label, value) entries of the six sections.

    Sections come in merge order and pairs in page order. In each section the n-th ``dt``
    pairs with the n-th ``dd``, stopping at the shorter list; label and value are their text
    nodes trimmed one by one and joined with no separator. Rows with null HTML get an empty
    array. Every stage is its own projection, so each regex runs once per row.
    """
    idx = range(len(SECTIONS))
    step = df.withColumn("_clean", H.drop_ignorable(F.col(html_col)))
    step = step.withColumns({"_sc%d" % i: _section_content(F.col("_clean"), SECTIONS[i]) for i in idx}).drop("_clean")
    step = step.withColumns({
        **{"_dt%d" % i: H.all_matches(F.col("_sc%d" % i), DT, 1) for i in idx},
        **{"_dd%d" % i: H.all_matches(F.col("_sc%d" % i), DD, 1) for i in idx},
    }).drop(*["_sc%d" % i for i in idx])
    parts = []
    for i in idx:
        dt, dd = F.col("_dt%d" % i), F.col("_dd%d" % i)
        pairs = F.slice(F.arrays_zip(dt.alias("dt"), dd.alias("dd")), 1, F.least(F.size(dt), F.size(dd)))
        parts.append(F.coalesce(F.transform(pairs, _placed(i)), F.array().cast(_ENTRY_ARRAY)))
    step = step.withColumn("_raw", F.concat(*parts)).drop(*["_dt%d" % i for i in idx], *["_dd%d" % i for i in idx])
    # The fragments of all sections are cleaned together, as every pass over a text has its cost.
    for part in ("label", "value"):
        step = step.withColumn("_" + part, H.stripped_texts_of(F.col("_raw")[part]))
    for part in ("label", "value"):
        fragments, texts = F.col("_raw")[part], F.col("_" + part)
        # Broken markup may run on into the next fragment; then each is cleaned by itself.
        apart = F.when(F.size(texts) == F.size(fragments), texts).otherwise(F.transform(fragments, H.stripped_text_of))
        step = step.withColumn("_" + part, apart)
    cleaned = F.transform("_raw", lambda e, k: F.struct(
        e["si"].alias("si"), e["section"].alias("section"), e["pos"].alias("pos"),
        F.get("_label", k).alias("label"), F.get("_value", k).alias("value"),
    ))
    return step.withColumn(name, cleaned).drop("_raw", "_label", "_value")


def section_pairs(detail_pages: DataFrame) -> DataFrame:
    """(url, section, pos, label, value): one row per dt/dd pair of the six sections."""
    fetched = detail_pages.where(F.col("html").isNotNull())
    return with_section_entries(fetched).select("url", F.explode("_entries").alias("e")).select(
        "url", "e.section", "e.pos", "e.label", "e.value"
    )


def _first_keys_last_values(entries: Column, key: str, value: str) -> Column:
    """Entries reduced to one per key: position of the first occurrence, value of the last.

    Repeated labels are rare, so the quadratic reduction only runs on rows that have one.
    """
    as_kv = F.transform(entries, lambda e: F.struct(e[key].alias("key"), e[value].alias("value")))
    keys = F.transform(entries, lambda e: e[key])
    firsts = F.filter(
        entries, lambda e, i: ~F.exists(F.slice(entries, 1, i), lambda x: x[key] == e[key])
    )
    reduced = F.transform(
        firsts,
        lambda e: F.struct(
            e[key].alias("key"),
            F.element_at(F.filter(entries, lambda x: x[key] == e[key]), -1)[value].alias("value"),
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), as_kv).otherwise(reduced)


def _as_kv(arr: Column) -> Column:
    return F.transform(arr, lambda e: F.struct(e["label"].alias("key"), e["value"].alias("value")))


def _options_entry(equip_json: Column, n_equipment: Column) -> Column:
    return F.when(
        n_equipment > 0, F.array(F.struct(F.lit("options").alias("key"), equip_json.alias("value")))
    ).otherwise(F.array().cast("array<struct<key:string,value:string>>"))


def _renamed(merged: Column) -> Column:
    """Labels renamed to output columns (unmapped labels keep their name), non-columns dropped."""
    mapping = F.create_map(*[x for k, v in LABEL_MAP.items() for x in (F.lit(k), F.lit(v))])
    columns = F.array(*[F.lit(c) for c in OUTPUT_COLUMNS])
    renamed = F.transform(
        merged,
        lambda e: F.struct(F.coalesce(F.try_element_at(mapping, e["key"]), e["key"]).alias("key"), e["value"].alias("value")),
    )
    return F.filter(renamed, lambda e: F.array_contains(columns, e["key"]))


def with_merged_sections(detail_pages: DataFrame) -> DataFrame:
    """Add ``_merged``: ordered (key, value) entries of the merged sections of each page.

    Sections other than equipment merge in order, a later equal label replacing the value;
    equipment pairs become one JSON object under ``options``. Each step is its own projection so
    that array expressions are computed once per row and never copied into the next lambdas.
    """
    return merge_entries(with_section_entries(detail_pages.where(F.col("html").isNotNull())))


def merge_entries(df: DataFrame, entries_col: str = "_entries") -> DataFrame:
    """Replace the section entries in ``entries_col`` by the merged entries ``_merged``."""
    equip = SECTIONS.index(EQUIPMENT_SECTION)
    e = F.col(entries_col)
    step = df.withColumns({
        "_before": _as_kv(F.filter(e, lambda x: x["si"] < equip)),
        "_after": _as_kv(F.filter(e, lambda x: x["si"] > equip)),
        "_equip": _as_kv(F.filter(e, lambda x: x["si"] == equip)),
    }).drop(entries_col)
    step = step.withColumn("_equip", _first_keys_last_values(F.col("_equip"), "key", "value"))
    step = step.withColumn(
        "_ordered",
        F.concat(
            F.col("_before"),
            _options_entry(F.to_json(F.map_from_entries(F.col("_equip"))), F.size(F.col("_equip"))),
            F.col("_after"),
        ),
    ).drop("_before", "_after", "_equip")
    return step.withColumn("_merged", _first_keys_last_values(F.col("_ordered"), "key", "value")).drop("_ordered")


def with_section_fields(detail_pages: DataFrame) -> DataFrame:
    """Add ``_fields``: section values keyed by output column name, as ordered entries."""
    return field_entries(with_merged_sections(detail_pages))


def field_entries(df: DataFrame, merged_col: str = "_merged") -> DataFrame:
    """Replace the merged entries in ``merged_col`` by ``_fields``, keyed by output column."""
    step = df.withColumn("_kept", _renamed(F.col(merged_col))).drop(merged_col)
    return step.withColumn("_fields", _first_keys_last_values(F.col("_kept"), "key", "value")).drop("_kept")


def merge_sections(detail_pages: DataFrame) -> DataFrame:
    """(url, sections): one label-to-value map per fetched page."""
    return with_merged_sections(detail_pages).select("url", F.map_from_entries("_merged").alias("sections"))


def rename_labels(detail_pages: DataFrame) -> DataFrame:
    """(url, fields): merged sections keyed by output column name."""
    return with_section_fields(detail_pages).select("url", F.map_from_entries("_fields").alias("fields"))
