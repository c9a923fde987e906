"""The record collection: the document store between the crawl and the cleaning job."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ludex.functions.json_values import NO_SIZE_LIMITS
from ludex.operators.skew import fits_broadcast, lookup_join
from ludex.schemas import DOCUMENT_SCHEMA, TEXT, struct
from ludex.scratch import materialize_and_count
from ludex.sources import folders
from ludex.sources.keyed_tables import KeyedTables

# Upper bound on a document's serialization overhead: field names, numeric values and markers.
_FRAMING_BYTES = 512
_TEXT_FIELDS = [column.name for column in DOCUMENT_SCHEMA if column.dataType == TEXT]
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
} | NO_SIZE_LIMITS


@dataclass(frozen=True)
class Collection:
    """A document store backed by files at ``path``, or else by a Spark connector (e.g. ``mongodb``) and its ``options``.

    ``id_field`` is the store's name for ``record_id``; document databases call it ``_id``.
    ``max_document_bytes`` is the store's document size limit, if any. ``schema`` may add
    fields after those of ``DOCUMENT_SCHEMA``.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    id_field: str = "record_id"
    max_document_bytes: int | None = None
    schema: StructType = DOCUMENT_SCHEMA

    def create(self, spark: SparkSession) -> None:
        """Initialize the collection so that it can be read before the first insert."""
        if self.path:
            folders.create(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents with the declared schema and apply any patches. Fails if the directory is missing."""
        schema = StructType([StructField(self.id_field, TEXT), *self.schema.fields[1:]])
        reader = spark.read.format(self.format).schema(schema).options(**self._options)
        documents = (
            reader.load(self.path, recursiveFileLookup=True)
            if self.path
            else reader.load()
        )
        documents = documents.withColumnRenamed(self.id_field, "record_id")
        if not (self.path and self._patches(spark).next_version()):
            return documents
        patches = self._patches(spark).read("documents")
        patched_ids = patches.select("record_id")
        unpatched = lookup_join(
            documents,
            patched_ids,
            ["record_id"],
            "left_anti",
            fits_broadcast(patched_ids),
        )
        return unpatched.unionByName(
            patches.dropna(subset="document").select("document.*")
        )

    def refusal(self) -> Column:
        """Return the reason the store would reject a document, or null if it is valid.

        One invalid document fails an entire bulk write, so validating first limits the loss to rejected documents.
        """
        reason = F.when(F.col("record_id").isNull(), "no_id")
        if self.max_document_bytes is None:
            return reason
        estimated_bytes = (
            sum(
                F.zeroifnull(F.octet_length(name)).cast("long") for name in _TEXT_FIELDS
            )
            + _FRAMING_BYTES
        )
        return reason.when(estimated_bytes > self.max_document_bytes, "too_large")

    def insert(self, documents: DataFrame, load_id: str | None = None) -> None:
        """Append documents without modifying existing ones. Idempotent when ``load_id`` is given."""
        if load_id and not self.path:
            documents = self.absent(documents)
        output_df = documents.select(*self.schema.names).withColumnRenamed(
            "record_id", self.id_field
        )
        writer = output_df.write.format(self.format).options(**self._options)
        if self.path:
            folders.append_load(documents.sparkSession, self.path, writer.save, load_id)
        else:
            writer.save(mode="append")

    def replace(self, outdated: DataFrame, documents: DataFrame) -> None:
        """Atomically replace the stored ``outdated`` documents with ``documents``.

        Only the differences are upserted under ``_patches``. Nothing is written if there are none.
        """
        if not self.path:
            raise ValueError("Only a collection in a folder can be patched.")
        document_struct = F.struct(*self.schema.names)
        old_df = outdated.select("record_id", document_struct.alias("old"))
        new_df = documents.select("record_id", document_struct.alias("new"))
        changes = old_df.join(new_df, "record_id", "full").filter(
            ~F.col("old").eqNullSafe(F.col("new"))
        )
        patches, n_patches = materialize_and_count(
            changes.select("record_id", F.col("new").alias("document"))
        )
        if n_patches:
            self._patches(documents.sparkSession).upsert(
                {"documents": patches.distinct()}
            )

    def absent(self, documents: DataFrame) -> DataFrame:
        """Return the documents whose ``record_id`` is not yet in the collection."""
        spark = documents.sparkSession
        if self.path and not folders.exists(spark, self.path):
            return documents
        return documents.join(
            self.read(spark).select("record_id"), "record_id", "left_anti"
        )

    def _patches(self, spark: SparkSession) -> KeyedTables:
        """Return the patch table. A patch overrides the document with the same ID; a null document is a tombstone."""
        patch_schema = struct(record_id=TEXT, document=self.schema)
        return KeyedTables(
            spark, f"{self.path}/_patches", {"documents": patch_schema}, ["record_id"]
        )

    @property
    def _options(self) -> dict[str, str]:
        return {**(_JSON_OPTIONS if self.format == "json" else {}), **self.options}
