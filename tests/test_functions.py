"""Tests for column functions against manually computed expected values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ludex.functions import dates, hardware, keys, prices, reviews, text, urls
from tests.support import evaluate

BASE_URL = "http://a/b/c/d;p?q"
# Examples from RFC 3986, section 5.4. Each pair is a reference and its URL resolved against BASE_URL.
RFC_EXAMPLES = """
    g:h g:h | g http://a/b/c/g | ./g http://a/b/c/g | g/ http://a/b/c/g/ | /g http://a/g | //g http://g
    | ?y http://a/b/c/d;p?y | g?y http://a/b/c/g?y | #s http://a/b/c/d;p?q#s | g#s http://a/b/c/g#s
    | ;x http://a/b/c/;x | g;x?y#s http://a/b/c/g;x?y#s | . http://a/b/c/ | ./ http://a/b/c/ | .. http://a/b/
    | ../ http://a/b/ | ../g http://a/b/g | ../.. http://a/ | ../../g http://a/g | ../../../../g http://a/g
    | /./g http://a/g | /../g http://a/g | g. http://a/b/c/g. | .g http://a/b/c/.g | g.. http://a/b/c/g..
    | ..g http://a/b/c/..g | ./../g http://a/b/g | ./g/. http://a/b/c/g/ | g/./h http://a/b/c/g/h
    | g/../h http://a/b/c/h | g;x=1/../y http://a/b/c/y | g?y/../x http://a/b/c/g?y/../x
    | g#s/../x http://a/b/c/g#s/../x | http:g http:g
"""


def resolve_against_base(href):
    return urls.resolve_url(F.lit(BASE_URL), href)


def catalog_date(value):
    return dates.format_release_date(dates.parse_release_date(value))


def tier_of_raw_text(value):
    return hardware.cpu_tier(hardware.clean_cpu_text(value))


def seventh_short_key(label):
    return keys.short_key(label, F.lit(7))


def far_short_key(label):
    return keys.short_key(label, F.lit(123456789))


TEXT_CASES = {
    prices.parse_price: {
        "1.250.000₫": 1250000.0,
        "19,99€": 19.99,
        "5,--€": 5.0,
        "$19.99": 1999.0,
        "$1,234.56": 1.23456,
        "0₫": 0.0,
        "Free": None,
        "1,234,567": None,
        ",": None,
        None: None,
    },
    prices.parse_local_price: {
        "$1,234.56": 1234.56,
        "1.234,56€": 1234.56,
        "Free": 0.0,
        "free": None,
        "$1.2.3": None,
    },
    prices.currency_of: {
        "5€ or $6": "EUR",
        "$5": "USD",
        "5₫": "VND",
        "5 kr": None,
        None: None,
    },
    text.keep_ascii_words: {
        "Café & Co.™": "Caf  Co",
        "株式会社": "",
        "a\x0b\xa0\tb_": "a\x0b\tb",
        None: None,
    },
    text.keep_unicode_words: {
        "Café™!": "Café",
        "株式\xa0会社。": "株式\xa0会社",
        "é²٣😀": "é٣",
    },
    text.strip: {
        "\xa0\u2028 a  b\n\u3000": "a  b",
        "\u200ba": "\u200ba",
        " ": "",
        None: None,
    },
    text.company_key: {"Fern & Co.": "fernco", "FÉRN-2": "férn2", "™": None},
    text.words: {
        "It's 2-D, naïve": ["it", "s", "2", "d", "na", "ve"],
        "": [],
        None: [],
    },
    reviews.review_bucket: {
        **dict.fromkeys(("Mix", "1 user reviews", "9 user reviews"), "Mixed"),
        **{label: label for label in ("10 user reviews", "1 user review", "", None)},
    },
    reviews.is_positive: {
        "Very Positive": True,
        "Mixed": False,
        "Negative": False,
        "Mix": None,
        "positive": None,
    },
    catalog_date: {
        "5 Mar, 2021": "05/03/2021",
        "29 FEB, 2020": "29/02/2020",
        **dict.fromkeys(
            (
                "Mar 5, 2021",
                "5 March, 2021",
                "5 Mar, 21",
                "31 Feb, 2021",
                " 5 Mar, 2021",
                "",
                None,
            )
        ),
    },
    dates.parse_release_period: {
        " mar 5 2021\n": (date(2021, 3, 5), "day"),
        "5 March, 2021": (date(2021, 3, 5), "day"),
        "March 2021": (date(2021, 3, 1), "month"),
        "q4 2021": (date(2021, 10, 1), "quarter"),
        "2021": (date(2021, 1, 1), "year"),
        **dict.fromkeys(
            ("31 Feb 2021", "Sept 2021", "0999", "Coming soon", "", None),
            (None, "unknown"),
        ),
    },
    hardware.clean_cpu_text: {
        "Intel Core i7 (3 GHz) or better": "Intel Ce i7",
        "FX (Core i7 class)": "FX",
        None: "",
    },
    tier_of_raw_text: {
        "Core i7 / Core I3": "Intel Core i3",
        "Core i(R)9": "Intel Core i9",
        "(i7)": "Intel Core i5",
    },
    hardware.first_number: {
        " 16 GB": 16.0,
        "512 MB": 512.0,
        "1.5 GB": 1.0,
        "some RAM": None,
        "８ GB": None,
    },
    hardware.size_in_gigabytes: {
        "512 MB RAM": 0.5,
        "1,5\xa0gb": 1.5,
        "DDR4 8GB": 8.0,
        "1 TB": 1024.0,
        "8": None,
    },
    resolve_against_base: {
        **dict(example.split() for example in RFC_EXAMPLES.split("|")),
        **dict.fromkeys((None, "", " \n"), BASE_URL),
        " //H/a//b/../100%\t": "http://H/a//100%",
        "https://x/a/../b": "https://x/b",
        "https://x/a\n": "https://x/a",
    },
    urls.canonical_url: {
        "https://shop.example.com/app/7?b=2&a=1#top": "https://shop.example.com/app/7?a=1&b=2",
        "HTTP://User:Pw@Shop.Example.com:80/App/%?&&": "http://User:Pw@shop.example.com:80/App/%",
        "https://x/?b=?&B&😀&￥": "https://x/?B&b=?&￥&😀",
        "JavaScript:Void(0)": "javascript:Void(0)",
        "https://x#a?b": "https://x",
    },
    urls.url_host: {
        "https://u@v@Shop.com:1/@": "shop.com",
        "http://[::1]:80": "[::1]",
        "a:b": None,
        "file:///a": None,
    },
    urls.app_number: {"/app/x/app/007/a": "007", "/App/7": None, None: None},
    seventh_short_key: {"Moss Valley": "Mo7", "M": "M7", "": "7", None: None},
    far_short_key: {"Moss Valley": "o123456789"},
}
LIST_CASES = [
    (text.join_text_nodes, ["\n a  b\t", "\xa0", " c"], "a  b c"),
    (text.join_text_nodes, [], ""),
    (hardware.ram_line, ["8 gb ram", " 2 GB VRAM", " 8 GB RAM"], " 2 GB VRAM"),
    (
        hardware.storage_line,
        ["x", "9 GB Available Space", "Storage"],
        "9 GB Available Space",
    ),
    (hardware.cpu_line, ["Ryzen 5", "Intel Core™ i5"], None),
]


@pytest.mark.parametrize("function", TEXT_CASES)
def test_string_column_functions(spark, function):
    cases = TEXT_CASES[function]
    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


@pytest.mark.parametrize(("function", "given", "expected"), LIST_CASES)
def test_array_column_functions(spark, function, given, expected):
    assert evaluate(spark, function, [given], "array<string>") == [expected]


def test_canonical_url_is_idempotent(spark):
    canonical_urls = list(TEXT_CASES[urls.canonical_url].values())
    assert evaluate(spark, urls.canonical_url, canonical_urls) == canonical_urls


def test_discount_percent_rounds_half_up(spark):
    sale_prices = [171.0, 175.0, 199.5, 0.0, 200.0]
    discounts = evaluate(
        spark,
        lambda price: prices.discount_percent(F.lit(200.0), price),
        sale_prices,
        "double",
    )
    assert discounts == [15, 13, 0, 100, None]


def test_caseless_company_key_is_case_insensitive(spark):
    names = ["ΟΔΟΣ ΑΕ", "Οδος ΑΕ", "İIı i", "Straße É", "STRAẞE é", "µſ", "™"]
    assert evaluate(spark, text.caseless_company_key, names) == [
        *["οδοσαε"] * 2,
        "iiii",
        *["straßeé"] * 2,
        "μs",
        None,
    ]
