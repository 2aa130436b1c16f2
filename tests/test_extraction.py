"""Hand-written pages for the card, section and JSON extraction rules.

All pages, names, phone numbers and texts here are made up for the tests.
"""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from listingflow.functions import html as H
from listingflow.operators import details as D
from listingflow.operators import pages as P
from listingflow.operators import records as R
from listingflow.plans import listings as L

LIST_PAGE = """<h1 data-testid="list-header-title">1,204 Offers</h1>
<article data-guid="ad-1" data-make="alpha" data-model="gt" data-price="41000" data-mileage="0">
  <a class="x ListItem_title__ndA4s" href="/offers/ad-1"><h2> Alpha GT &amp; hardtop </h2></a>
  <span data-testid="VehicleDetails-speedometer">90 kW (122 hp)</span>
</article>
<!-- <article data-guid="hidden"></article> -->
<article data-mileage='5' data-guid="ad-2" class="c"><h2>B&nbsp;</h2>
  <a href="/offers/other">no title class</a>
  <span data-testid="VehicleDetails-speedometer">- kW (- hp)</span></article>
<article><a href="/offers/x" class="ListItem_title__ndA4s"><h2>No guid</h2></a>
  <span data-testid="VehicleDetails-speedometer">100 kW(136 hp)</span></article>
<li class="pagination-item"><button>1</button></li>
<li class="pagination-item"><button>20</button></li>
<li class="pagination-item"><button>Next</button></li>
<li class="other"><button>99</button></li>"""

DETAIL_PAGE = """<section data-cy="basic-details-section"><dl>
  <dt>Type</dt><dd>Used</dd><dt>Seats</dt><dd>4</dd><dt>Doors</dt><dd>2</dd>
  <dt>Warranty</dt><dd>12 months</dd><dt>Seats</dt><dd>5</dd><dt>Extra</dt></dl></section>
<section data-cy="equipment-section"><dl>
  <dt>Comfort</dt><dd><ul><li>Radio</li> <li>Heater</li></ul></dd></dl></section>
<section data-cy="color-section"><dl><dt>price</dt><dd>7</dd></dl></section>
<script id="__NEXT_DATA__" type="application/json"></script>
<script type="application/json" id="__NEXT_DATA__">
{"props":{"pageProps":{"listingDetails":{"id":"ad-1","description":"<b>One</b>owner &amp; more","images":[],
"prices":{"public":{"priceRaw":42000}},"location":{"zip":"01067"},"seller":{"isDealer":false,"phones":[]},
"vehicle":{"make":"Alpha","model":"","modelVersionInput":"GT 1600","mileageInKmRaw":0,
"numberOfSeats":2,"equipment":{},"hadAccident":false,"noOfPreviousOwners":0}}}}}
</script>"""

BASE = "https://www.autoplatz.example"


def _list_pages(spark, htmls):
    rows = [(i, "https://s/lst/a?x=1", 0, i + 1, h) for i, h in enumerate(htmls)]
    return spark.createDataFrame(rows, "page_id long, search_url string, search_ord long, page int, html string")


def _detail_pages(spark, rows):
    return spark.createDataFrame(rows, "url string, html string")


def test_cards_skip_comments_and_read_fields_in_any_attribute_order(spark):
    cards = P.card_summaries(_list_pages(spark, [LIST_PAGE])).orderBy("pos").collect()
    assert [c.guid for c in cards] == ["ad-1", "ad-2", None]
    first, second, third = cards
    assert first.ad_title == "Alpha GT & hardtop"
    assert (first.make_orig, first.price, first.mileage) == ("alpha", "41000", "0")
    assert (first.kw, first.hp) == ("90", "122")
    assert first.ad_url == BASE + "/offers/ad-1"
    assert second.ad_title == "B"
    assert second.ad_url is None and second.kw is None and second.hp is None
    assert second.mileage == "5" and second.price is None
    assert (third.kw, third.hp) == ("100", "136")


def test_header_count_and_last_page(spark):
    pages = _list_pages(spark, [LIST_PAGE, "<h1 data-testid='list-header-title'> 12 Offers</h1>", "<p>none</p>", None])
    counts = {r.page_id: r.n for r in P.result_counts(pages).collect()}
    assert counts == {0: 1204, 1: -1, 2: -1, 3: -1}
    last = {r.page_id: r.last_page for r in P.last_pages(pages).collect()}
    assert last == {0: 20, 1: 1, 2: 1}


def test_truncation_stops_at_first_bad_page(spark):
    card = '<article data-guid="g"></article>'
    rows = [
        (1, "s1", 0, 1, card), (2, "s1", 0, 2, "<p>no cards</p>"), (3, "s1", 0, 3, card),
        (4, "s2", 1, 1, None), (5, "s2", 1, 2, card),
        (6, "s3", 2, 1, card), (7, "s3", 2, 1, card), (8, "s3", 2, 2, card),
    ]
    pages = spark.createDataFrame(rows, "page_id long, search_url string, search_ord long, page int, html string")
    kept = sorted((r.search_url, r.page) for r in P.truncate_pages(pages).collect())
    assert kept == [("s1", 1), ("s3", 1), ("s3", 2)]
    cards = P.kept_cards(pages).collect()
    # A page fetched twice counts once above, but all its cards' occurrences stay.
    assert sorted((c.search_url, c.page, c.page_id) for c in cards) == [
        ("s1", 1, 1), ("s3", 1, 6), ("s3", 1, 7), ("s3", 2, 8),
    ]


def test_sections_pair_truncate_and_keep_last_label(spark):
    pages = _detail_pages(spark, [("u", DETAIL_PAGE)])
    pairs = D.section_pairs(pages).orderBy("section", "pos").collect()
    basic = [(p.label, p.value) for p in pairs if p.section == "basic-details-section"]
    assert basic == [("Type", "Used"), ("Seats", "4"), ("Doors", "2"), ("Warranty", "12 months"), ("Seats", "5")]
    equipment = [(p.label, p.value) for p in pairs if p.section == "equipment-section"]
    assert equipment == [("Comfort", "RadioHeater")]
    merged = D.merge_sections(pages).collect()[0].sections
    assert merged["Seats"] == "5"
    assert json.loads(merged["options"]) == {"Comfort": "RadioHeater"}
    fields = D.rename_labels(pages).collect()[0].fields
    assert fields == {"condition": "Used", "seats": "5", "doors": "2", "options": '{"Comfort":"RadioHeater"}', "price": "7"}


def test_broken_markup_in_a_section_leaves_the_other_pairs_whole(spark):
    """An unclosed tag ends with its own value, in this section and in the next."""
    page = """<section data-cy="basic-details-section"><dt>Type</dt><dd>new <b</dd><dt>Seats</dt><dd>4 > 2</dd></section>
    <section data-cy="color-section"><dt>Colour</dt><dd> Red <i>metallic</i></dd></section>"""
    rows = D.section_pairs(_detail_pages(spark, [("u", page)])).collect()
    assert [(r.section, r.pos, r.label, r.value) for r in rows] == [
        ("basic-details-section", 0, "Type", "new <b"), ("basic-details-section", 1, "Seats", "4 > 2"),
        ("color-section", 0, "Colour", "Redmetallic"),
    ]


def test_texts_of_all_sections_are_cleaned_in_one_pass(spark):
    """Once for labels and once for values, and for each the way out for broken markup."""
    entries = D.with_section_entries(_detail_pages(spark, [("u", DETAIL_PAGE)]))
    assert entries._jdf.queryExecution().analyzed().toString().count("unescapeHtml4") <= 4


def test_last_json_script_is_parsed_and_flattened(spark):
    pages = _detail_pages(spark, [("u", DETAIL_PAGE), ("v", "<p>no script</p>"), ("w", None)])
    js = {r.url: r.json for r in D.embedded_json(pages).collect()}
    assert js["v"] is None and js["w"] is None and js["u"].strip().startswith("{")
    flat = D.flatten_listing(pages).collect()
    assert len(flat) == 1
    row = flat[0]
    assert (row.record_id, row.make_orig, row.model_orig, row.model_orig_details) == ("ad-1", "Alpha", "GT 1600", "GT 1600")
    assert (row.price, row.mileage, row.ad_img, row.seller_phone) == ("42000", "0", None, None)
    assert (row.seller_isDealer, row.vehicle_hadAccident) == ("False", "False")
    desc = {r.url: r.description for r in D.strip_html(pages).collect()}["u"]
    assert " ".join(desc.split()) == "One owner & more"


def test_worked_advert_end_to_end(spark):
    lists = _list_pages(spark, [LIST_PAGE])
    details = _detail_pages(spark, [(BASE + "/offers/ad-1", DETAIL_PAGE)])
    history = spark.createDataFrame([("zz",), (None,)], "record_id string")
    res = L.build_listings(lists, details, history)
    recs = res.records.collect()
    assert len(recs) == 1
    r = recs[0].asDict()
    assert (r["record_id"], r["make_orig"], r["price"], r["seats"]) == ("ad-1", "Alpha", "42000", "2")
    assert r["model_orig"] == r["model_orig_details"] == "GT 1600"
    assert r["mileage"] == "0"
    assert (r["kw"], r["hp"]) == ("90", "122")
    assert r["ad_title"] == "Alpha GT & hardtop" and r["ad_url"] == BASE + "/offers/ad-1"
    assert (r["condition"], r["doors"]) == ("Used", "2")
    assert json.loads(r["options"]) == {"Comfort": "RadioHeater"}
    assert r["location_zip"] == "01067"
    assert r["vehicle_hadAccident"] == "False"
    assert r["seller_isDealer"] is None and r["vehicle_noOfPreviousOwners"] is None
    assert (r["date_scraped"], r["source"], r["currency"], r["mileage_unit"]) == ("2026-12-14", "autoplatz", "Euro", "KM")
    rejects = sorted((x.pos, x.reason) for x in res.rejects.collect())
    assert rejects == [(1, "bad_card"), (2, "fetch_failed")]


def test_reject_reasons(spark):
    good_card = '<article data-guid="{g}"><a class="ListItem_title__ndA4s" href="/offers/{g}"><h2>t</h2></a></article>'
    page = "".join(good_card.format(g=g) for g in ("a", "b", "c", "d"))
    lists = _list_pages(spark, [page])
    details = _detail_pages(spark, [
        (BASE + "/offers/a", None),
        (BASE + "/offers/b", "<p>no json</p>"),
        (BASE + "/offers/c", '<script id="__NEXT_DATA__" type="application/json">{"props": {</script>'),
        (BASE + "/offers/d", '<script type="application/json" id="__NEXT_DATA__">'
                             '{"props":{"pageProps":{"listingDetails":{"id":"d","vehicle":null}}}}</script>'),
    ])
    history = spark.createDataFrame([], "record_id string")
    att = R.attach_details(P.card_summaries(lists), details)
    assert {r.guid: r.status for r in att.collect()} == {"a": "fetch_failed", "b": "ok", "c": "ok", "d": "ok"}
    reasons = {r.guid: r.reason for r in att.collect()}
    assert reasons == {"a": "fetch_failed", "b": "no_json", "c": "bad_json", "d": "bad_json"}
    assert L.build_listings(lists, details, history).records.count() == 0


def test_usable_value_rules(spark):
    rows = [
        ("0", "7", "x"), ("", "0", "y"), (None, None, "None"), ("null", "false", "z"), ("false", None, "false"),
        ("{}", "", "[]"), ("[]", "null", None), ("'0'", "5", None),
    ]
    df = spark.createDataFrame(rows, "_j_price string, price string, _x string").withColumn(
        "_fields", F.create_map(F.lit("price"), F.col("_x"))
    )
    out = [r.price for r in R.coalesce_sources(df, columns=("price",)).collect()]
    assert out == ["7", "0", None, "false", "false", "[]", None, "'0'"]


class _TextNodes(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts = []

    def handle_data(self, data):
        self.parts.append(data)


def test_description_text_matches_standard_library_parser(spark):
    samples = [
        "<b>Belmara</b> replaced keys<br/><ul><li>bumper</li> <li>minor</li></ul>&nbsp;T&Uuml;V new",
        "plain &amp; simple",
        "<p>a<!-- note --></p><p>b &lt;c&gt;</p>",
        "x<br>y",
    ]
    rows = [(str(i), json.dumps({"props": {"pageProps": {"listingDetails": {"description": s}}}})) for i, s in enumerate(samples)]
    df = spark.createDataFrame(
        [(u, '<script id="__NEXT_DATA__" type="application/json">%s</script>' % j) for u, j in rows],
        "url string, html string",
    )
    got = {r.url: " ".join(r.description.split()) for r in D.strip_html(df).collect()}
    for i, s in enumerate(samples):
        p = _TextNodes()
        p.feed(s)
        p.close()
        want = " ".join(" ".join(x for x in p.parts if x != "").split())
        assert got[str(i)] == want, (s, got[str(i)], want)


def test_attribute_values_and_classes_are_quote_aware(spark):
    page = ('<article title="a > b" data-guid=\'q-1\'><a href="/offers/q" class="ListItem_title__ndA4sX"><h2>no</h2></a>'
            '<a class="ListItem_title__ndA4s" href="/offers/q-1"><h2>yes</h2></a></article>')
    card = P.card_summaries(_list_pages(spark, [page])).collect()[0]
    assert card.guid == "q-1"
    assert card.ad_url == BASE + "/offers/q-1"
    assert re.fullmatch(r"no", card.ad_title)


@pytest.mark.parametrize("start", ["price <ask us, ", "a lone \" <b ", "<p class='x "])
def test_long_texts_without_a_closing_bracket_keep_their_words(spark, start):
    text = start + "word " * 20_000
    out = spark.createDataFrame([(text,)], "t string").select(H.spaced_text_of(F.col("t"))).first()[0]
    assert out.count("word") == 20_000


def test_adverts_of_today_without_a_price_on_the_card(spark):
    card = '<article data-guid="{g}" data-make="Card" data-price="{p}"><a class="ListItem_title__ndA4s" href="/offers/{g}"><h2> T&amp;x </h2></a></article>'
    page = "".join(card.format(g=g, p=p) for g, p in (("a", ""), ("b", "9"), ("c", "8"), ("old", "7")))
    script = '<script id="__NEXT_DATA__" type="application/json">{{"props":{{"pageProps":{{"listingDetails":{{"id":"{g}","prices":{{"public":{{"priceRaw":{p}}}}}}}}}}}}}</script>'
    details = _detail_pages(spark, [(f"{BASE}/offers/{g}", script.format(g="id-" + g, p=p)) for g, p in (("a", 0), ("b", 0), ("c", 5), ("old", 1))])
    found = L.new_adverts_today(_list_pages(spark, [page]), details, spark.createDataFrame([("old",)], "record_id string"))
    assert {(r.record_id, r.ad_title, r.make_orig, r.price) for r in found.collect()} == {
        ("id-a", "T&x", "Card", None), ("id-b", "T&x", "Card", "9"), ("id-c", "T&x", "Card", "5"),
    }
