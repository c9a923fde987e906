"""Plain Python reference results for the queries that parse pages or dump files."""

from collections import Counter, defaultdict
from itertools import combinations

from ludex.operators.storefront import DETAIL_COLUMNS
from ludex.queries import files, pages
from ludex.schemas import RECORD_FIELDS
from tests import brute_force as plain
from tests.support import table_rows


def all_credits(data_dir):
    return [
        {"page_id": page["page_id"], "role": role, "pos": pos, "value": value}
        for page in plain.details(data_dir)
        for role, values in page["credits"].items()
        for pos, value in enumerate(values)
    ]


def page_elements(data_dir):
    return [
        {
            "page_id": page["page_id"],
            "title": root.first_text("title"),
            "ad_text": root.first_text("div.ad"),
            "nav_links": [
                link.attributes["href"]
                for link in root.select("nav a")
                if "href" in link.attributes
            ],
            "article_text": root.running_text("article"),
        }
        for page in table_rows(data_dir, "pages")
        for root in [plain.parse_html(page["html"])]
    ]


def answered_requests(data_dir):
    return [
        request
        for request in plain.build_requests(data_dir)
        if request["detail_page_id"] is not None
    ]


def records_with_redirects(data_dir):
    redirects = [
        page
        for page in plain.pages(data_dir)
        if page["status"] in (301, 302, 303, 307, 308)
    ]
    responses = plain.details(data_dir) + [
        page for page in redirects if page["redirect_to"] is not None
    ]
    first_responses = plain.deduplicate_requests(
        sorted(responses, key=lambda page: page["page_id"])
    )
    resolved = {}
    for request, page in first_responses.items():
        for hops in range(21):
            if page and page["kind"]:
                resolved[request] = page | {
                    "final_key": page["source_key"],
                    "hops": hops,
                }
                break
            page = page and first_responses.get(
                (page["crawl_id"], plain.canonicalize_url(page["redirect_to"]))
            )
    return plain.scrape_records(data_dir, resolved)


def open_requests(data_dir):
    rows = []
    for crawl_id in (
        run["crawl_id"]
        for run in table_rows(data_dir, "crawl_runs")
        if run["kept"] == "pages"
    ):
        requested = {
            link["source_key"]: "detail"
            for link in plain.build_requests(data_dir)
            if link["crawl_id"] == crawl_id
        }
        crawl_pages = [
            page for page in plain.pages(data_dir) if page["crawl_id"] == crawl_id
        ]
        for key, kind in (
            requested | dict.fromkeys(plain.seeds(data_dir), "listing")
        ).items():
            attempts = [page for page in crawl_pages if page["source_key"] == key]
            if not any(page["kind"] for page in attempts):
                stats = {
                    "n_attempts": len(attempts),
                    "last_status": attempts[-1]["status"] if attempts else None,
                }
                rows.append(
                    {"crawl_id": crawl_id, "source_key": key, "kind": kind} | stats
                )
    return rows


def crawl_funnel(data_dir):
    stages = {
        "n_pages": plain.pages(data_dir),
        "n_listing_pages": plain.pages(data_dir, "listing"),
        "n_links": plain.links(data_dir),
        "n_on_domain": [link for link in plain.links(data_dir) if link["on_domain"]],
        "n_allowed": [link for link in plain.links(data_dir) if link["followed"]],
        "n_requests": plain.build_requests(data_dir),
        "n_with_page": answered_requests(data_dir),
        "n_records": plain.scrape_records(data_dir),
    }
    counts = {
        name: Counter(row["crawl_id"] for row in rows) for name, rows in stages.items()
    }
    return [
        {"crawl_id": key} | {name: counts[name][key] for name in stages}
        for key in counts["n_pages"]
    ]


def extraction_coverage(data_dir):
    by_crawl = defaultdict(list)
    rows = []
    previous_shares = {}
    for page in plain.deduplicate_requests(plain.details(data_dir)).values():
        by_crawl[page["crawl_id"]].append(page)
    for _, crawl_id in sorted(
        (min(page["fetched_at"] for page in group), key)
        for key, group in by_crawl.items()
    ):
        for field in DETAIL_COLUMNS:
            n_pages = len(by_crawl[crawl_id])
            n_filled = sum(bool(page[field]) for page in by_crawl[crawl_id])
            stats = {
                "n_pages": n_pages,
                "n_filled": n_filled,
                "share": n_filled / n_pages,
            }
            rows.append(
                {
                    "crawl_id": crawl_id,
                    "field": field,
                    "previous_share": previous_shares.get(field),
                }
                | stats
            )
            previous_shares[field] = stats["share"]
    return rows


def publisher_mixups(data_dir):
    rows = []
    for page in plain.details(data_dir):
        recorded = (page["publisher"] or "").strip() or None
        listed = plain.first(page["credits"]["publisher"])
        if recorded != listed:
            rows.append(
                page | {"recorded_publisher": recorded, "listed_publisher": listed}
            )
    return rows


def tag_pairs(data_dir):
    latest_tags = {
        page["source_key"]: sorted(set(page["credits"]["tag"]))
        for page in plain.details(data_dir)
    }
    tag_lists = list(filter(None, latest_tags.values()))
    tag_counts = Counter(tag for tags in tag_lists for tag in tags)
    pair_counts = Counter(pair for tags in tag_lists for pair in combinations(tags, 2))
    return [
        {
            "tag_a": a,
            "tag_b": b,
            "n_titles": n,
            "lift": n * len(tag_lists) / (tag_counts[a] * tag_counts[b]),
        }
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]


def dump_records_for_layouts(*layouts):
    return lambda data_dir: [
        row | {"line_no": row["position"], "record_no": row["position"]}
        for row in plain.dump_records(data_dir)
        if row["layout"] in layouts
    ]


def valid_dump_records(data_dir):
    return [row for row in plain.dump_records(data_dir) if row["status"] == "ok"]


def restored_records(data_dir):
    columns = ("crawl_id", *RECORD_FIELDS)
    layouts = defaultdict(list)
    for row in valid_dump_records(data_dir):
        layouts[
            tuple(None if row[name] == "" else row[name] for name in columns)
        ].append(row["layout"])
    return [
        dict(zip(columns, key), n_copies=len(group), n_layouts=len(set(group)))
        for key, group in layouts.items()
    ]


def damaged_dumps(data_dir):
    rows = []
    for file in table_rows(data_dir, "dump_files"):
        records = [
            row
            for row in plain.dump_records(data_dir)
            if row["file_id"] == file["file_id"]
        ]
        status_counts = Counter(row["status"] for row in records)
        is_truncated = file["layout"] == "json_feed" and bool(
            plain.parse_complete_arrays(file["body"])[1].strip()
        )
        error_positions = [
            row["position"] for row in records if row["status"] != "ok"
        ] + [len(records) + 1] * is_truncated
        counts = {
            f"n_{status}": status_counts[status]
            for status in ("ok", "malformed", "mistyped")
        }
        rows += (
            [
                file
                | counts
                | {"unfinished": is_truncated, "first_damage": error_positions[0]}
            ]
            if error_positions
            else []
        )
    return rows


def dump_count_mismatches(data_dir):
    crawl_ids = {file["crawl_id"] for file in table_rows(data_dir, "dump_files")}
    counts = defaultdict(
        lambda: dict.fromkeys(
            ("n_jsonl", "n_csv", "n_csv_feed", "n_json_feed", "n_collection"), 0
        )
    )
    for row in valid_dump_records(data_dir) + table_rows(data_dir, "game_records"):
        counts[row["crawl_id"], row["name"] or ""][
            f"n_{row.get('layout', 'collection')}"
        ] += 1
    return [
        {"crawl_id": crawl_id, "name": name} | layout_counts
        for (crawl_id, name), layout_counts in counts.items()
        if crawl_id in crawl_ids and len(set(layout_counts.values())) > 1
    ]


def schema_drift(data_dir):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    occurrences = defaultdict(list)
    for file in table_rows(data_dir, "dump_files"):
        for record in map(
            plain.json_value,
            file["body"].split("\n") if file["layout"] == "jsonl" else [],
        ):
            for key, value in record.items() if isinstance(record, dict) else []:
                occurrences[
                    file["crawl_id"], key, json_types.get(type(value), "null")
                ].append(file["file_id"])
    return [
        dict(zip(("crawl_id", "field", "json_type"), key))
        | {
            "n_lines": len(file_ids),
            "n_files": len(set(file_ids)),
            "declared": key[1] in RECORD_FIELDS,
        }
        for key, file_ids in occurrences.items()
    ]


def ingested_file_counts(data_dir):
    counts = defaultdict(lambda: {"n_ok": 0, "n_malformed": 0, "n_mistyped": 0})
    for row in dump_records_for_layouts("jsonl")(data_dir):
        counts[row["file_id"], row["crawl_id"]][f"n_{row['status']}"] += 1
    return [
        {"file_id": file_id, "crawl_id": crawl_id} | stats
        for (file_id, crawl_id), stats in counts.items()
    ]
