"""Detect license texts and notices by hashing their canonical form.

Canonicalization follows the SPDX matching guidelines: it ignores case, whitespace, punctuation,
comment markers, list numbering, copyright lines and regional spellings. The remaining text must
match a known text exactly, so modified clauses and passing mentions of a license are not reported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.expressions import with_pushdown_barrier
from ludex.llm.tables import join_lookup
from ludex.sources.tables import repartition_if_small

# Maps spelling variants in license texts to their canonical form.
_EQUIVALENT_SPELLINGS = {
    "&": " and ",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
_COPYRIGHT_LINE = r"(?:copyright\h*+(?:\(c\)|©|[\[<{]|\d{4})|©|\(c\)\h*+\d{4})[^\n]*+"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\h)"
# Copyright lines and list numbers may be preceded by indentation and comment markers.
_IGNORED_AT_LINE_START = rf"\n[\h#*/;%!<>-]*+(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"
_PUNCTUATION = r"[^\p{L}\p{N}\n]++"


def scan_licenses(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Scan ``doc_id, text`` rows for known licenses and return ``doc_id, digest, licenses, is_license``.

    ``catalog`` has one ``license, text`` row per variant of a license or notice, as provided by
    ``ludex.llm.license_catalog``. Each document's full text, paragraphs and lines are looked up in it.
    ``licenses`` is the sorted list of matches, and ``is_license`` is true if the full text matches.
    ``digest`` is the SHA-256 of the canonicalized full text.

    Null text is treated as empty, and an empty canonical form never matches. Texts are never
    truncated. Rows with the same id (including null) are merged, keeping all their licenses and the
    greatest digest. Empty input gives empty output. Other columns, and catalog rows containing a
    null, are ignored.
    """
    lines = _canonical_lines(
        repartition_if_small(docs.select("doc_id", "text"), "doc_id"), "doc_id"
    )
    paragraphs = F.split("lines", r"\n\n")
    span_array = F.array_distinct(
        F.concat(F.array("lines"), paragraphs, F.split("lines", r"\n"))
    )
    spans = lines.select("doc_id", F.posexplode(span_array).alias("place", "lines"))
    digests = spans.select(
        "doc_id",
        (F.col("place") == 0).alias("is_entire"),
        _digest(F.col("lines")).alias("digest"),
    )
    joined = join_lookup(digests, _known_digests(catalog), "digest").filter(
        "is_entire or licenses is not null"
    )
    return joined.groupBy("doc_id").agg(
        F.max(F.when(F.col("is_entire"), F.col("digest"))).alias("digest"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("licenses")))).alias(
            "licenses"
        ),
        F.bool_or(F.col("is_entire") & F.isnotnull("licenses")).alias("is_license"),
    )


def _known_digests(catalog: DataFrame) -> DataFrame:
    lines = _canonical_lines(catalog.filter(F.isnotnull("license")), "license").filter(
        F.col("lines").rlike(r"[^\n]")
    )
    return lines.groupBy(_digest(F.col("lines")).alias("digest")).agg(
        F.collect_set("license").alias("licenses")
    )


def _canonical_lines(texts: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` column and ``lines``, the canonicalized text with newlines preserved."""
    replacements = F.array(
        *[
            F.lit(list(pair))
            for pair in [("\r\n", "\n"), ("\r", "\n"), *_EQUIVALENT_SPELLINGS.items()]
        ]
    )
    normalized = F.aggregate(
        replacements,
        F.lower(F.concat_ws("", F.lit("\n"), "text")),
        lambda text, pair: F.when(
            text.contains(pair[0]), F.replace(text, pair[0], pair[1])
        ).otherwise(text),
    )
    lines = F.regexp_replace(
        F.regexp_replace(normalized, _IGNORED_AT_LINE_START, "\n"), _PUNCTUATION, ""
    )
    return texts.select(key, with_pushdown_barrier(lines=lines))


def _digest(lines: Column) -> Column:
    return F.sha2(F.array_join(F.split(lines, r"\n"), ""), 256)
