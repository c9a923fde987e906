"""Small input tables covering edge cases that are rare in real crawls.

All data is synthetic, including the malformed markup and corrupt files.
"""

import csv
import io
import json
from datetime import datetime, timedelta
from html import escape
from random import Random

from ludex.schemas import RECORD_FIELDS
from ludex.sources.record_files import CSV_FIELD_ORDER

SHOP = "https://shop.example.com"
START = datetime(2024, 1, 31, 23, 40)
CRAWLS = (1, 2, 3, 4, 5, 6, 99)


def _nullable_values(text: str) -> list[str | None]:
    return [None, *text.split("|")]


NAMES = _nullable_values(
    '|Moss Valley™|Moss Valley™|M|M1|M11| M|株式|Café, "Le" \\|#1|a\r\nb\rc\nd|😀|1|null|\ufeffx'
)
COMPANIES = _nullable_values(
    "| |\t|™|株式会社|Fern & Co.|Fern & Co.|FERN CO|fern-co|Fern Cox|Bern Co|Ferrn Co|Frn Co|Férn Co|Lantern, Inc."
    "|Lantern Ink|antern Inc|\xa0|Студия Мох|СТУДИЯ МОХ|Студия Мах|e\u0301clair|𝒜lpha One|Alpha One"
)
TAGS = _nullable_values("|Action|Action|Action|action|Café Sim|RPG")
REVIEWS = _nullable_values(
    "| |Mix|Mixed|Very Positive|Very Positive|positive|Mostly Negative|1 user reviews|10 user reviews"
)
DATES = _nullable_values(
    "|5 Mar, 2021|05 MAR, 2021|29 Feb, 2020|29 Feb, 2021|0 Jan, 2020|30 Dec, 2011|10 Oct, 1582|1 Jan, 0001"
    "|1 Jan, 0000| 5 Mar, 2021|5 Mar, 2021\n|5 March, 2021|5 Sept, 2021|Mar 5, 2021|march 31 2021|5 Mar 2021"
    "|5 Mar, 21|May 2021|May, 2021|q4 2025|Q5 2025|\xa02021\xa0|0999|Coming soon|5  Mar, 2021|５ Mar, 2021"
)
MEMORY = _nullable_values(
    "|some RAM|512 MB RAM|17 GB|DDR4 1,5gb|８ GB|1.2.5 GB|0 GB|16\xa0GB"
    + "| 8 GB RAM|2 GB" * 9
)
STORAGE = _nullable_values(
    "| |500 MB|501 GB|1 TB|0.25TB|500 GB|007 GB|"
    + "9" * 30
    + " GB"
    + "| 20 GB|3 GB" * 9
)
PROCESSORS = _nullable_values(
    "|Core i7 / Core I3|FX (Core i7 class)|i9 (a\nb) (c)|i(R)7|Core i9 or over, \\|i,3|ior9| Core i7 (or i3|\tx\t"
)
DESCRIPTIONS = _nullable_values(
    "|™|a quiet farm|a quiet farm|A loud, LOUD farm.|space\u2028race\x85 2|a race|"
    + "long tale " * 9000
)
PRICES = (None, 0.0, 0.1, 19.99, 171.0, 175.0, 200.0, 200.0, 12500000.0, 1e21)
PRICE_TEXTS = _nullable_values(
    "|Free|Free |120.000₫|120.000₫|90.000₫|19,99€|5,--€|,5|,|$19.99|$1,234.56|1,234,567|0₫|€5 or $6.50|1.2.3$|８₫"
)
LINK_FORMS = (
    f"{SHOP}/app/{{}}/ {SHOP}/app/{{}}/ /app/{{}}/ ../app/{{}}/ ../../x/../app/./{{}}/ //SHOP.example.com/app/{{}}/#r"
    " /app/{}/?b=2&a=1 /app/{}/?a=1&&b=2# /app/{}/?& HTTPS://U:p@Eu.Shop.example.com:8443/app/{}/100% /App/{}/"
    " https://notshop.example.com/app/{}/ https://shop.example.com.example.net/app/{}/ /app/x/app/{}/.."
    " ?page={} #{} javascript:void({}) http://[::1]:80/app/{} https://shop.example.com?{}"
).split()


def build_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    records = _game_records(rng)
    store_pages = _store_pages(rng)
    return {
        "crawl_runs": _crawl_runs(),
        "robots_rules": _robots_rules(),
        "listing_templates": _listing_templates(),
        "store_pages": store_pages,
        "listing_rows": _listing_rows(rng),
        "game_records": records,
        "dump_files": _dump_files(rng, records),
        "pages": _articles(rng),
        **_loaded_tables(rng),
    }


def _rows(columns: str, tuples) -> list[dict]:
    return [dict(zip(columns.split(), values)) for values in tuples]


def _random_timestamp(rng: Random) -> datetime:
    return START + timedelta(
        minutes=5 * rng.randrange(12), microseconds=rng.choice((0, 0, 0, -1))
    )


def _random_app_id(rng: Random) -> int:
    """Return a random app id, skewed so that one hot key gets about a third of the rows."""
    return 7 if rng.random() < 1 / 3 else rng.randrange(30)


def _random_href(rng: Random) -> str | None:
    if rng.random() < 0.08:
        return rng.choice((None, "", " \n", "\t/app/7/ "))
    return rng.choice(LINK_FORMS[:6] if rng.random() < 0.5 else LINK_FORMS).format(
        _random_app_id(rng)
    )


def _crawl_runs() -> list[dict]:
    week_later = START + timedelta(days=7)
    runs = [
        (
            1,
            week_later,
            week_later,
            "records",
            ["shop.example.com", "eu.shop.example.com"],
        ),
        (2, START, week_later, "records", [None, "", "SHOP.Example.com"]),
        (3, week_later, week_later, "records", ["", None]),
        (4, START, None, "records", []),
        (5, START, None, "pages", ["shop.example.com"]),
        (6, week_later, week_later, "pages", ["example.com", "example.net"]),
        (7, week_later, week_later, "records", ["shop.example.com"]),
        (8, week_later, None, "pages", ["shop.example.com"]),
    ]
    return _rows("crawl_id started_at finished_at kept allowed_domains", runs)


def _robots_rules() -> list[dict]:
    disallowed = (
        "",
        "/app/1",
        "/app/1",
        "/app/2/",
        "/app/_",
        "/app/%",
        "/App/",
        "/app/7/?a=1&b",
        "/?1",
    )
    rules = [("shop.example.com", prefix, False) for prefix in disallowed]
    rules += [
        ("SHOP.example.com", prefix, True)
        for prefix in ("/app/12", "/app/2/", "/app/15/")
    ]
    return _rows(
        "host prefix allow",
        [*rules, ("example.com", "/", False), ("notshop.example.com", "/", False)],
    )


def _listing_templates() -> list[dict]:
    templates = [
        (1, SHOP + "/search/?sort=top&page={page}", 1, 3),
        (2, "HTTPS://Shop.example.com/search/?page={page}&sort=top#list", 3, 5),
        (3, SHOP + "/search/?page={page}", 9, 1),
        (4, SHOP + "/featured", -1, 2),
        (5, SHOP + "/top/{page}/{page}", 2**31 - 2, 2**31 - 1),
    ]
    return _rows("template_id url_template first_page last_page", templates)


def _listing_rows(rng: Random) -> list[dict]:
    rows = [
        {
            "row_id": row_id,
            "crawl_id": rng.choice(CRAWLS),
            "template_id": rng.choice((1, 1, 1, 1, 2, 2, row_id % 40)),
            "page_no": rng.randrange(3),
            "page_url": rng.choice(
                (f"{SHOP}/search/?sort=top&page=1", SHOP, f"{SHOP}/a/b/c?x#y")
            ),
            "pos": rng.randrange(3),
            "seen_at": _random_timestamp(rng),
            "name": rng.choice(NAMES),
            "release_date": rng.choice(DATES[1:]),
            "original_price_text": rng.choice(PRICE_TEXTS),
            "final_price_text": rng.choice(PRICE_TEXTS),
            "href": _random_href(rng),
        }
        for row_id in rng.sample(range(10_000), 600)
    ]
    return rows + rng.choices(rows, k=60) + rows[:1] * 40


def _game_records(rng: Random) -> list[dict]:
    pools = (
        NAMES,
        DATES,
        PRICES,
        PRICES,
        REVIEWS,
        COMPANIES,
        COMPANIES,
        TAGS,
        DESCRIPTIONS,
    )
    pools += (MEMORY, STORAGE, PROCESSORS)
    records, latest_by_app = [], {}
    for record_id in rng.sample(range(10_000), 500):
        app_id = rng.choice(
            (
                None,
                _random_app_id(rng),
                _random_app_id(rng),
                _random_app_id(rng),
                rng.randrange(200),
            )
        )
        fields = {name: rng.choice(pool) for name, pool in zip(RECORD_FIELDS, pools)}
        if app_id in latest_by_app and rng.random() < 0.6:
            changed_field = rng.choice(RECORD_FIELDS)
            fields = latest_by_app[app_id] | {changed_field: fields[changed_field]}
        latest_by_app[app_id] = fields
        metadata = {
            "record_id": f"{record_id:024x}",
            "crawl_id": rng.choice(CRAWLS),
            "scraped_at": _random_timestamp(rng),
        }
        records.append(
            metadata
            | {"source_key": None if app_id is None else f"{SHOP}/app/{app_id}/"}
            | fields
        )
    return records


def _html_element(prefix: str, text: str | None, suffix: str) -> str:
    return "" if text is None else f"{prefix}{escape(text)}{suffix}"


def _listing_html(rng: Random) -> str:
    fragments = []
    for _ in range(rng.randrange(25)):
        tag_prefix = rng.choice(
            (
                '<a class="search_result_row"',
                "<A data-x='a > b' CLASS='x\tsearch_result_row'",
            )
        )
        fragments += [
            tag_prefix
            + _html_element(' href="', _random_href(rng), '"')
            + '><span class="title">Cover</span>',
            _html_element(
                "<div class=search_name><span class=title>",
                rng.choice(NAMES),
                "<!-- c -->II</span></div>",
            ),
            _html_element(
                '<div class="search_released">', rng.choice(DATES), "&nbsp;</div>"
            ),
            _html_element(
                '<div class="discount_original_price">',
                rng.choice(PRICE_TEXTS),
                "</div>",
            ),
            _html_element(
                '<div class="discount_final_price"><i>now</i>',
                rng.choice(PRICE_TEXTS),
                "</div>",
            ),
            "</a>",
        ]
    return (
        "<script>'<a class=\"search_result_row\">'</script><a class=search_result_row_header>x</a>"
        + "".join(fragments)
    )


def _detail_html(rng: Random) -> str:
    def build_links(attributes: str, pool: list) -> str:
        texts = rng.choices(pool, k=rng.randrange(5))
        return "".join(f"<a{attributes}>{escape(text or '')}</a>, " for text in texts)

    lines = [
        rng.choice(MEMORY) or "",
        "4 GB RAM",
        f"{rng.choice(STORAGE)} Available Space",
        "Intel Core i5",
    ]
    review = rng.choice(REVIEWS)
    blocks = [
        _html_element(
            '<div class="summary column"><span class="game_review_summary">',
            review,
            "</span></div>",
        ),
        f"<div id=developers_list class='{rng.choice(('', 'column summary'))}'>{build_links('', COMPANIES)}</div>",
        f'<!-- <div class="summary column"><a>old</a> --><div class="summary column">{build_links("", COMPANIES)}</div>',
        f'<div class="popular_tags_ctn glance_tags_ctn"><p>{build_links(" class=app_tag", TAGS)}</div>',
        '<div id="game_area_description"> One<p>two &amp;<p><b>1 < 2</b>&nbsp;<style>a>b{}</style><br>end </div>',
        '<div class="game_area_sys_req_leftCol"><ul class="bb_ul">'
        + "".join(
            f"<li><strong>RAM:</strong> {line}{rng.choice(('', '<br> ', '</li>'))}"
            for line in lines
        )
        + "</ul></div><ul class=bb_ul><li>Core i9</ul>",
    ]
    return "".join(block for block in blocks if rng.random() < 0.9)


def _store_pages(rng: Random) -> list[dict]:
    responses = []
    for _ in range(40):
        url = rng.choice(
            (
                f"{SHOP}/search/?page={rng.randint(1, 5)}&sort=top",
                f"{SHOP}/featured?#top",
            )
        )
        responses.append((rng.choice(CRAWLS), url, 200, None, _listing_html(rng)))
    for _ in range(300):
        url = f"{SHOP}/app/{_random_app_id(rng)}/{rng.choice(('', '', '', '#top', '?b=2&a=1'))}"
        html = _detail_html(rng)
        html = rng.choice(
            (html,) * 7 + (None, "", html[: html.rfind(">", 0, len(html) // 2) + 1])
        )
        status = rng.choice((200,) * 12 + (199, 299, 300, 301, 302, 304, 308, 404, 429))
        redirect_to = rng.choice(
            (
                None,
                f"{SHOP}/app/{_random_app_id(rng)}/",
                f"{SHOP}/app/{_random_app_id(rng)}/",
            )
        )
        responses.append((rng.choice(CRAWLS), url, status, redirect_to, html))
    for outcome in ("found", "lost"):
        responses += [
            (5, f"{SHOP}/{outcome}/{hop}", 307, f"{SHOP}/{outcome}/{hop + 1}", None)
            for hop in range(40)
        ]
    responses += [
        (5, f"{SHOP}/found/40", 404, None, None),
        (5, f"{SHOP}/loop", 303, f"{SHOP}/loop", None),
    ]
    rng.shuffle(responses)
    pages = _rows("crawl_id url status redirect_to html", responses)
    return [
        page | {"page_id": index - 5, "fetched_at": _random_timestamp(rng)}
        for index, page in enumerate(pages)
    ]


def _articles(rng: Random) -> list[dict]:
    html = (
        "<title>A &lt;b&gt; </title><script>'</p><nav>'</script><nav><li><a href='/a?x&amp;y'>a</a><a>b</a>"
        "<li><a href>c</a></nav><div class='big ad'><b>Buy</b> now</div><article><p><b>One<p>two</article>after"
    )
    bodies = [
        None,
        "",
        "plain",
        html,
        *(html[: html.index(">", rng.randrange(170)) + 1] for _ in range(20)),
    ]
    return _rows(
        "page_id url html",
        [(page_id, None, body) for page_id, body in enumerate(bodies)],
    )


def _dump_files(rng: Random, records: list[dict]) -> list[dict]:
    json_edge_cases = [
        "{}",
        '{"name": "a", "name": "b", "Name": 1, "x": {"k": 1, "k": [2, "}"]}, "x": true}',
        '{"name": 1, "name": null, "game_tag": "\\"s\\u00e9\\\\", "final_price_number_discount": 12e2}',
        '{"name": {"a": 1, "a": 2}}',
        '{"final_price_number_original": "0"}',
        '{"final_price_number_original": true, "": []}',
        '{"final_price_number_original": 123456789012345678901234567890, "\\u006eame": "escaped key"}',
        '{"description": 5}',
    ]
    jsonl_edge_cases = [
        "",
        " \t\r",
        "worker restarted",
        "[]",
        "null",
        '""',
        "{}{}",
        "{},{}",
        '{}],"closed":true}',
        "\xa0",
    ]
    jsonl_edge_cases += [
        '{"name": NaN}',
        "{'name': 'a'}",
        '{"name": "a",}',
        '{"name": "\t"}',
        '{"x": 01}',
        '{"x": "\\q"}',
    ]
    csv_edge_cases = [
        "",
        " ",
        "worker restarted",
        '""',
        "," * 11,
        'a"b,"c"d,1.,.5e+1' + ",\\" * 8,
        "a,b,Free" + "," * 9,
    ]
    csv_edge_cases += [
        f"a,b,1,{price}" + "," * 8 for price in (" 1", "1d", "NaN", "-0", "1e", "0x1")
    ]

    def build_json_record() -> str:
        record = rng.choice(records)
        serialized = json.dumps(
            {name: record[name] for name in RECORD_FIELDS},
            ensure_ascii=rng.random() < 0.5,
        )
        return serialized if rng.random() < 0.6 else rng.choice(json_edge_cases)

    def build_csv_record(columns: list[str]) -> str:
        record = rng.choice(records)
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record.get(name) for name in columns)
        return (
            buffer.getvalue()[:-2] if rng.random() < 0.6 else rng.choice(csv_edge_cases)
        )

    def build_body(layout: str) -> str:
        size = rng.randrange(12)
        if layout == "jsonl":
            lines = [
                (
                    build_json_record()
                    if rng.random() < 0.6
                    else rng.choice(jsonl_edge_cases)
                )
                for _ in range(size)
            ]
            return rng.choice(("\n", "\r\n")).join(lines)
        if layout == "json_feed":
            arrays = [
                "[ "
                + ",\n".join(build_json_record() for _ in range(rng.randrange(4)))
                + "]"
                for _ in range(size // 3)
            ]
            return "\n".join(arrays) + rng.choice(
                ("", " ", "", "[{},]", "[1]", '[{"a": NaN}]', "x[{}]", "[{} {}]")
            )
        columns = list(CSV_FIELD_ORDER)
        if layout == "csv_feed":
            columns = rng.sample([*columns, "link"], rng.choice((2, 12, 13)))
        header = [",".join(columns)] if layout == "csv_feed" else []
        lines = [
            *header,
            *(build_csv_record(columns) for _ in range(size)),
            *header,
            build_csv_record(columns),
        ]
        return "".join(rng.choice(("\r\n", "\n", "\r")) + line for line in lines)

    files = []
    for file_id, layout in enumerate(
        ["jsonl", "csv", "csv_feed", "json_feed"] * 20 + ["xml"]
    ):
        text = build_body(layout)
        truncate_at = rng.randrange(len(text) + 1) if rng.random() < 0.3 else len(text)
        files.append(
            (
                file_id,
                3 if layout == "xml" else rng.choice((1, 2, 42)),
                layout,
                text[:truncate_at],
            )
        )
    return _rows(
        "file_id crawl_id layout body",
        [*files, (-1, 1, "jsonl", "{}"), (-2, 1, "csv", "," * 11 + '"a""')],
    )


def _loaded_tables(rng: Random) -> dict[str, list[dict]]:
    keys = [None, "", "mo1", "Mo1 ", *(f"Mo{index}" for index in range(120))]

    def build_table(columns: str, make_values) -> list[dict]:
        rows = [
            (key, *make_values(index))
            for index, key in enumerate(keys)
            if rng.random() < 0.95
        ]
        key_conflicts = [
            (key, *make_values(999))
            for key in [*rng.choices(keys, k=5), None, *["Mo7"] * 50]
        ]
        return _rows(
            f"game_id {columns}", rows + key_conflicts + rng.choices(rows, k=20)
        )

    dates = _nullable_values(
        "05/03/2021|31/02/2021|01/01/2020|01/01/2018|5/3/2021|01/01/2020\n|"
    )
    cpu_tiers = [
        "Intel Core i3",
        "Intel Core i5",
        "Intel Core i7",
        "Intel Core i9",
        "intel core i3",
    ]
    choice = rng.choice
    return {
        "loaded_games": build_table(
            "name game_tag release_date description",
            lambda n: (choice(NAMES), choice(TAGS), choice(dates), None),
        ),
        "loaded_game_companies": build_table(
            "publisher_id developer publisher",
            lambda n: (
                choice([f"Fe{n}"] * 12 + [None, "Fe3"]),
                "Fern",
                choice(COMPANIES),
            ),
        ),
        "loaded_game_details": build_table(
            "final_price_number_discount final_price_number_original review_summary",
            lambda n: (choice(PRICES), choice(PRICES), choice(REVIEWS)),
        ),
        "loaded_system_requirements": build_table(
            "cleaned_cpu minimum_ram_gb minimum_rom_gb",
            lambda n: (
                choice(cpu_tiers),
                choice((0, 2, 2.5, 8, 16, 17)),
                choice((1, 10, 11, 100, 500, 501)),
            ),
        ),
    }
