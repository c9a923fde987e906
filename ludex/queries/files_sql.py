"""DuckDB SQL for the expected round-trip results of the sinks and feeds in ``files``."""

from ludex.schemas import PRICE_FIELDS, RECORD_FIELDS

_RECORD_COLUMNS = ", ".join(RECORD_FIELDS)
_EMPTY_AS_NULL = ", ".join(
    name if name in PRICE_FIELDS else f"nullif({name}, '') AS {name}"
    for name in RECORD_FIELDS
)

SINK_JSONL = f"SELECT {_RECORD_COLUMNS} FROM game_records"
SINK_CSV = f"SELECT {_EMPTY_AS_NULL} FROM game_records"
EXPORT_CSV_FEED = f"SELECT crawl_id, {_EMPTY_AS_NULL} FROM game_records JOIN crawl_runs USING (crawl_id)"
EXPORT_JSON_FEED = f"SELECT crawl_id, {_RECORD_COLUMNS} FROM game_records JOIN crawl_runs USING (crawl_id)"
