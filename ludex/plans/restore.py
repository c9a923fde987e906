"""Jobs that recover records from dump files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.keys import digest
from ludex.functions.text import empty_to_null
from ludex.schemas import PRICE_FIELDS, RECORD_FIELDS, TEXT, TIME
from ludex.scratch import materialize
from ludex.sources import dumps, folders
from ludex.sources.collection import Collection

RECORD_ID_LENGTH = 24


def write_recovered_records(parsed_df: DataFrame, output_path: str) -> DataFrame:
    """Publish a dump reader's output in a single pass and read it back.

    Valid records go to ``<output_path>/output=records``. The rest go to ``<output_path>/output=quarantine``
    with their source file, position and raw text.
    """
    output_partition = F.when(F.col("status") == dumps.OK, "records").otherwise(
        "quarantine"
    )
    routed_df = parsed_df.withColumn("output", output_partition)
    folders.publish(
        parsed_df.sparkSession,
        output_path,
        routed_df.write.partitionBy("output").parquet,
    )
    return parsed_df.sparkSession.read.schema(routed_df.schema).parquet(output_path)


def deduplicate_records(valid_df: DataFrame) -> DataFrame:
    """Deduplicate records within each crawl, counting occurrences (``n_copies``) and dump layouts (``n_layouts``).

    Empty strings are converted to null first, because CSV cannot distinguish the two.
    """
    normalized_cols = [
        F.col(name) if name in PRICE_FIELDS else empty_to_null(F.col(name)).alias(name)
        for name in RECORD_FIELDS
    ]
    n_layouts = sum(
        F.max((F.col("layout") == layout).cast("long")) for layout in dumps.LAYOUTS
    )
    return (
        valid_df.select("crawl_id", "layout", *normalized_cols)
        .groupBy("crawl_id", *RECORD_FIELDS)
        .agg(F.count("*").alias("n_copies"), n_layouts.alias("n_layouts"))
    )


def restore_collection(
    parsed_df: DataFrame, collection: Collection, recovery_path: str
) -> DataFrame:
    """Insert the distinct valid records from a dump reader into ``collection`` and return them.

    ``recovery_path`` is a new path for ``write_recovered_records``. Dumps contain no ids, timestamps or URLs,
    so each document's id is a hash of its content, which makes the insert idempotent.
    """
    recovered_df = write_recovered_records(parsed_df, recovery_path)
    deduped_df = materialize(
        deduplicate_records(recovered_df.filter(F.col("output") == "records"))
    )
    metadata_cols = {
        "record_id": digest(
            F.to_json(F.struct("crawl_id", *RECORD_FIELDS)), RECORD_ID_LENGTH
        ),
        "scraped_at": F.lit(None).cast(TIME),
        "source_key": F.lit(None).cast(TEXT),
    }
    collection.insert(collection.absent(deduped_df.withColumns(metadata_cols)))
    return deduped_df
