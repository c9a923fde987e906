"""Brute-force reference implementations of the page and dump jobs, built on the standard library's parsers.

They share no code with the library and provide the expected results where SQL cannot.
"""

import csv
import io
import json
import re
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

from ludex.schemas import LIST_PRICE, PRICE_FIELDS, PRICE_PAID, RECORD_FIELDS
from tests.support import table_rows

TAG_LINKS = "div.glance_tags_ctn.popular_tags_ctn a.app_tag"
CSV_COLUMNS = [*RECORD_FIELDS[:7], "description", "game_tag", *RECORD_FIELDS[9:]]


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict
    parent: "Element | None"
    children: list = field(default_factory=list)

    def walk(self):
        yield self
        for child in self.children:
            if isinstance(child, Element):
                yield from child.walk()

    def select(self, selector: str) -> list["Element"]:
        matches = [self]
        for step in selector.split():
            descendants = {
                element
                for ancestor in matches
                for element in ancestor.walk()
                if element is not ancestor
            }
            matches = [
                element
                for element in self.walk()
                if element in descendants and element.fits(step)
            ]
        return matches

    def fits(self, selector: str) -> bool:
        tag, *qualifiers = re.split("(?=[.#])", selector)
        classes_and_id = [
            f".{name}" for name in self.attributes.get("class", "").split()
        ] + [f"#{self.attributes.get('id')}"]
        return tag == self.tag and all(
            qualifier in classes_and_id for qualifier in qualifiers
        )

    def first_text(self, selector: str) -> str | None:
        return first(direct_text_nodes(self.select(selector)))

    def running_text(self, selector: str) -> str:
        elements = {
            element for match in self.select(selector) for element in match.walk()
        }
        return " ".join(filter(None, map(str.strip, direct_text_nodes(elements))))


def first(values):
    return next(iter(values), None)


def direct_text_nodes(elements) -> list[str]:
    nodes = [
        child
        for element in elements
        for child in element.children
        if isinstance(child, tuple)
    ]
    return [text for _, text in sorted(nodes)]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element("", {}, None)

    def handle_starttag(self, tag, attrs):
        if tag in ("p", "div", "ul", "li", "footer"):
            self.handle_endtag("p")
        if tag == "li":
            self.handle_endtag("li")
        element = Element(
            tag, {name: value or "" for name, value in attrs}, self.current
        )
        self.current.children.append(element)
        if tag not in ("br", "img", "meta", "input"):
            self.current = element

    def handle_endtag(self, tag):
        element = self.current
        while element and element.tag != tag:
            element = element.parent
        if element:
            self.current = element.parent

    def handle_comment(self, data):
        self.current.children.append(None)

    def handle_data(self, data):
        siblings = self.current.children
        position, previous_text = (
            siblings.pop()
            if siblings and isinstance(siblings[-1], tuple)
            else (self.getpos(), "")
        )
        siblings.append((position, previous_text + data))


def parse_html(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    if builder.rawdata:
        # The parser leaves text buffered when the page ends inside an unclosed script or style element.
        builder.handle_data(builder.rawdata)
    return builder.root


def canonicalize_url(url: str) -> str:
    parts = urlsplit(url)
    userinfo, separator, host_port = parts.netloc.rpartition("@")
    query = "&".join(sorted(filter(None, parts.query.split("&"))))
    return parts._replace(
        netloc=userinfo + separator + host_port.lower(), query=query, fragment=""
    ).geturl()


def seeds(data_dir: str) -> set[str]:
    return {
        canonicalize_url(template["url_template"].replace("{page}", str(page_no)))
        for template in table_rows(data_dir, "listing_templates")
        for page_no in range(template["first_page"], template["last_page"] + 1)
    }


@cache
def pages(data_dir: str, kind: str | None = None) -> list[dict]:
    """Return the stored pages, oldest first, optionally filtered by ``kind``."""
    classified, seed_urls = [], seeds(data_dir)
    for page in sorted(
        table_rows(data_dir, "store_pages"), key=lambda page: page["page_id"]
    ):
        key = canonicalize_url(page["url"])
        is_usable = page["status"] // 100 == 2 and page["html"]
        page_kind = "listing" if key in seed_urls else "detail"
        classified.append(
            page | {"source_key": key, "kind": page_kind if is_usable else None}
        )
    return [page for page in classified if kind is None or page["kind"] == kind]


@cache
def links(data_dir: str) -> list[dict]:
    domains_by_crawl = {
        run["crawl_id"]: run["allowed_domains"]
        for run in table_rows(data_dir, "crawl_runs")
    }
    rows = []
    for page in pages(data_dir, "listing"):
        for pos, row in enumerate(
            parse_html(page["html"]).select("a.search_result_row")
        ):
            href = row.attributes.get("href")
            key = canonicalize_url(urljoin(page["url"], (href or "").strip()))
            on_domain = _is_on_domain(
                urlsplit(key).hostname, domains_by_crawl.get(page["crawl_id"])
            )
            rows.append(
                {
                    "page_id": page["page_id"],
                    "crawl_id": page["crawl_id"],
                    "pos": pos,
                    "name": row.first_text("div.search_name span.title"),
                    "release_date": (
                        row.first_text("div.search_released") or ""
                    ).strip(),
                    "original_price_text": row.first_text(
                        "div.discount_original_price"
                    ),
                    "final_price_text": row.first_text("div.discount_final_price"),
                    "href": href,
                    "source_key": key,
                    "on_domain": on_domain,
                    "followed": on_domain
                    and _is_allowed_by_robots(
                        key, table_rows(data_dir, "robots_rules")
                    ),
                }
            )
    return rows


def _is_on_domain(host: str | None, domains: list | None) -> bool:
    if not host or domains is None:
        return False
    labels = host.split(".")
    allowlist = {domain.lower() for domain in domains if domain}
    return not allowlist or any(
        ".".join(labels[start:]) in allowlist for start in range(len(labels))
    )


def _is_allowed_by_robots(url: str, rules: list[dict]) -> bool:
    parts = urlsplit(url)
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    host_rules = [
        rule
        for rule in rules
        if rule["host"].lower() == parts.hostname and rule["prefix"]
    ]
    matches = [
        (len(rule["prefix"]), rule["allow"])
        for rule in host_rules
        if path.startswith(rule["prefix"])
    ]
    return max(matches)[1] if matches else True


@cache
def details(data_dir: str) -> list[dict]:
    return [
        page | _extract_detail_fields(parse_html(page["html"]))
        for page in pages(data_dir, "detail")
    ]


def parse_requirements(lines: list[str]) -> dict:
    patterns = {
        "minimum_ram": "RAM",
        "minimum_rom": "(?i)storage|available space",
        "minimum_cpu": "Core i",
    }
    return {
        name: first(filter(re.compile(pattern).search, lines))
        for name, pattern in patterns.items()
    }


def _extract_detail_fields(root: Element) -> dict:
    def extract_names(elements) -> list[str]:
        return list(
            filter(
                None,
                (
                    (first(direct_text_nodes([element])) or "").strip()
                    for element in elements
                ),
            )
        )

    lines = direct_text_nodes(root.select("div.game_area_sys_req_leftCol ul.bb_ul li"))
    developers, tag = root.select("div#developers_list a"), root.first_text(TAG_LINKS)
    return {
        "description": root.running_text("div#game_area_description"),
        "review_summary": root.first_text(
            "div.summary.column span.game_review_summary"
        ),
        "developer": first(direct_text_nodes(developers)),
        "publisher": root.first_text("div.summary.column a"),
        "game_tag": tag and tag.strip(),
        "lines": lines,
        **parse_requirements(lines),
        "credits": {
            "developer": extract_names(developers),
            "publisher": extract_names(
                link
                for link in root.select("div.summary.column a")
                if link not in developers
            ),
            "tag": extract_names(root.select(TAG_LINKS)),
        },
    }


def deduplicate_requests(rows: list[dict]) -> dict[tuple, dict]:
    return {(row["crawl_id"], row["source_key"]): row for row in reversed(rows)}


def build_requests(data_dir: str) -> list[dict]:
    responses = deduplicate_requests(details(data_dir))
    return [
        link
        | {
            "listing_page_id": link["page_id"],
            "detail_page_id": responses.get(key, {}).get("page_id"),
        }
        for key, link in deduplicate_requests(
            [link for link in links(data_dir) if link["followed"]]
        ).items()
    ]


def _parse_price(text: str | None) -> float | None:
    numeric_text = "".join(
        character for character in text or "" if character in "0123456789,"
    )
    return (
        float(numeric_text.replace(",", "."))
        if numeric_text.count(",") < min(2, len(numeric_text))
        else None
    )


def assemble_records(
    data_dir: str, responses: dict[tuple, dict] | None = None
) -> list[dict]:
    """Join requests to their detail pages, without applying defaults or validation.

    ``responses`` maps each request to its page's fields and defaults to the request's own first detail page.
    """
    responses = (
        deduplicate_requests(details(data_dir)) if responses is None else responses
    )
    records = []
    for request in build_requests(data_dir):
        if page := responses.get((request["crawl_id"], request["source_key"])):
            prices = {
                PRICE_PAID: request["final_price_text"],
                LIST_PRICE: request["original_price_text"],
            }
            record = (
                page
                | request
                | {name: _parse_price(text) for name, text in prices.items()}
            )
            columns = ("crawl_id", "source_key", "final_key", "hops", *RECORD_FIELDS)
            records.append({name: record[name] for name in columns if name in record})
    return records


def scrape_records(
    data_dir: str, responses: dict[tuple, dict] | None = None
) -> list[dict]:
    records = assemble_records(data_dir, responses)
    for record in records:
        record[LIST_PRICE] = (
            record[PRICE_PAID] if record[LIST_PRICE] is None else record[LIST_PRICE]
        )
        record["review_summary"] = (
            "Mix" if record["review_summary"] is None else record["review_summary"]
        )
    required_fields = ("review_summary", *RECORD_FIELDS[9:])
    return [
        record
        for record in records
        if record[LIST_PRICE] is not None and all(map(record.get, required_fields))
    ]


def json_value(text: str):
    """Parse ``text`` as strict JSON, returning ``None`` if it is invalid."""
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


@cache
def dump_records(data_dir: str) -> list[dict]:
    parsers = {
        "jsonl": _parse_jsonl,
        "csv": _parse_csv,
        "csv_feed": _parse_csv,
        "json_feed": _parse_json_feed,
    }
    return [
        file | dict.fromkeys(RECORD_FIELDS) | {"position": position} | parsed_record
        for file in table_rows(data_dir, "dump_files")
        if file["layout"] in parsers
        for position, parsed_record in parsers[file["layout"]](file)
    ]


def _parse_record(value) -> dict:
    if not isinstance(value, dict):
        return {"status": "malformed"}
    fields = {
        name: value[name] for name in RECORD_FIELDS if value.get(name) is not None
    }
    if any(
        type(item) not in ((int, float) if name in PRICE_FIELDS else (str,))
        for name, item in fields.items()
    ):
        return {"status": "mistyped"}
    return {"status": "ok"} | {
        name: float(item) if name in PRICE_FIELDS else item
        for name, item in fields.items()
    }


def _parse_jsonl(file: dict):
    for line_no, line in enumerate(file["body"].split("\n"), 1):
        if line.strip(" \t\r"):
            yield line_no, _parse_record(json_value(line))


def parse_complete_arrays(remaining: str) -> tuple[list[dict], str]:
    """Parse a feed's leading valid arrays and return their objects and the unparsed remainder."""
    objects = []
    while True:
        end_offsets = [match.end() for match in re.finditer(r"\]", remaining)]
        end = first(
            end for end in end_offsets if isinstance(json_value(remaining[:end]), list)
        )
        if end is None or not all(
            isinstance(item, dict) for item in json_value(remaining[:end])
        ):
            return objects, remaining
        objects, remaining = objects + json_value(remaining[:end]), remaining[end:]


def _parse_json_feed(file: dict):
    """Parse a JSON feed, recovering the last array's longest valid prefix by trying to close it after each brace."""
    objects, remaining = parse_complete_arrays(file["body"])
    candidates = (
        json_value(remaining[: match.end()] + "]")
        for match in reversed(list(re.finditer("}", remaining)))
    )
    objects += (
        first(
            parsed
            for parsed in candidates
            if parsed and all(isinstance(item, dict) for item in parsed)
        )
        or []
    )
    return enumerate(map(_parse_record, objects), 1)


def _parse_csv(file: dict):
    # Append a sentinel row to detect an unterminated quote, which would make it part of the quoted field.
    *rows, last_row = filter(
        None, csv.reader(io.StringIO(file["body"] + "\n∎", newline=""))
    )
    rows += [] if last_row == ["∎"] else [None]
    header = CSV_COLUMNS
    if file["layout"] == "csv_feed" and rows:
        header = rows[0]
        rows = [row for row in rows if row != header]
    for position, row in enumerate(rows, 1):
        if row is None or len(row) != len(header):
            yield position, _parse_record(None)
        else:
            yield position, _parse_record(
                {
                    name: _parse_csv_value(name, cell)
                    for name, cell in zip(header, row)
                    if cell
                }
            )


def _parse_csv_value(name: str, cell: str):
    try:
        return (
            float(cell)
            if name in PRICE_FIELDS and not cell.strip("0123456789+-.eE")
            else cell
        )
    except ValueError:
        return cell
