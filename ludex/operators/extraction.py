"""Extract fields from a DataFrame of HTML pages using CSS selectors."""

import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from ludex.operators import markup
from ludex.operators.markup import Field, PageScanner
from ludex.session import configure_arrow_batch_size

# Pickle the task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keep batches small: as Python objects, rows use many times more memory than their raw text.
_MAX_BATCH_ROWS = 1000


class Layout(NamedTuple):
    """Extraction spec for one page type: ``fields`` of the whole page, or of each element matching ``rows``."""

    fields: Mapping[str, Field]
    rows: str | None = None


def extract(
    pages: DataFrame,
    keep_cols: Sequence[str],
    fields: Mapping[str, Field],
    rows: str | None = None,
) -> DataFrame:
    """Parse each page's ``html`` once and return each field as an array of values in document order.

    The result includes ``keep_cols`` and has one row per page. With a ``rows`` selector it has one row
    per matching element instead, numbered from 0 in ``pos``, and fields are matched within that element.
    This step blocks predicate pushdown and column pruning, so narrow ``pages`` and ``fields`` beforehand.
    """
    extracted = extract_layouts(
        pages, keep_cols, F.lit(["page"]), {"page": Layout(fields, rows)}
    ).drop("layout")
    return extracted if rows else extracted.drop("pos")


def extract_layouts(
    pages: DataFrame,
    keep_cols: Sequence[str],
    names: Column,
    layouts: Mapping[str, Layout],
) -> DataFrame:
    """Like ``extract``, but for several layouts in one scan; the array column ``names`` lists each page's layouts.

    Each output row has its layout name in ``layout`` and nulls for the fields of other layouts.
    """
    layouts_to_parse = F.lit(
        [name for name, layout in layouts.items() if layout.fields or layout.rows]
    ).cast("array<string>")
    html = F.when(F.arrays_overlap(names, layouts_to_parse), F.col("html"))
    source = pages.select(*keep_cols, names.alias("_layouts"), html.alias("_html"))
    schema = (
        StructType(source.schema.fields[: len(keep_cols)])
        .add("layout", StringType())
        .add("pos", IntegerType())
    )
    scanners = {}
    for name, (fields, rows) in layouts.items():
        scanners[name] = (
            PageScanner(list(fields.values()), rows) if fields or rows else None,
            list(fields),
        )
        for field in fields:
            schema.add(field, ArrayType(StringType()))
    configure_arrow_batch_size(pages.sparkSession)
    return source.mapInArrow(partial(_scan_batches, scanners, schema.names), schema)


def _scan_batches(
    scanners: Mapping[str, tuple[PageScanner | None, list[str]]],
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *passthrough_columns, layouts_by_page, html_bodies = batch.columns
        results = _scan_pages(scanners, layouts_by_page, html_bodies)
        while chunk := list(islice(results, _MAX_BATCH_ROWS)):
            page_indices, layouts, positions, rows = zip(*chunk)
            columns = [
                column.take(pa.array(page_indices)) for column in passthrough_columns
            ]
            columns += [pa.array(layouts), pa.array(positions, pa.int32())]
            for field in names[len(columns) :]:
                columns.append(
                    pa.array([row.get(field) for row in rows], pa.list_(pa.string()))
                )
            yield pa.RecordBatch.from_arrays(columns, names)


def _scan_pages(
    scanners: Mapping[str, tuple[PageScanner | None, list[str]]],
    layouts_by_page: pa.Array,
    html_bodies: pa.Array,
) -> Iterator[tuple[int, str, int, dict[str, list[str]]]]:
    for page_index, (layouts, html) in enumerate(
        zip(layouts_by_page.to_pylist(), html_bodies)
    ):
        for layout in layouts:
            scanner, fields = scanners[layout]
            for pos, record in enumerate(
                scanner.scan(html.as_py() or "") if scanner else [[]]
            ):
                yield page_index, layout, pos, dict(zip(fields, record))
