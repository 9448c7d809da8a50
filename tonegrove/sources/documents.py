"""Document collections backed by JSON Lines files or a database with a Spark connector."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonegrove.runtime import materialize
from tonegrove.sources.tables import FILE_FORMATS, Table

# Make the MongoDB connector's append mode update fields of existing documents without upserting.
_UPDATE_OPTIONS = {"operationType": "update", "upsertDocument": "false"}


@dataclass(frozen=True)
class Collection:
    """A document collection with an explicit `schema`. Missing fields are read as null.

    If `path` is set, documents are stored there as `store_format` files. Otherwise `store_format`
    names a connector such as 'mongodb' and `options` holds its connection settings. `key` is
    the field that identifies a document in `insert_missing` and `update`.
    """

    schema: str
    path: str | None = None
    store_format: str = "json"
    options: Mapping[str, str] = field(default_factory=dict)
    key: str | None = None

    @staticmethod
    def named(
        name: str,
        schema: str,
        folder: str,
        store_format: str,
        options: Mapping[str, str],
    ) -> Collection:
        """Return the collection `name`, keyed by `doc_id`. File formats live under `folder`."""
        if store_format in FILE_FORMATS:
            return Collection(
                schema, f"{folder}/{name}", store_format, options, "doc_id"
            )
        return Collection(
            schema, None, store_format, {**options, "collection": name}, "doc_id"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents."""
        if self.path:
            return self._files(spark).read()
        return spark.read.load(
            format=self.store_format, schema=self.schema, **self.options
        )

    def append(self, documents: DataFrame) -> None:
        """Insert documents without checking for duplicates."""
        if self.path:
            self._files(documents.sparkSession).append(documents)
        else:
            documents = documents.to(StructType.fromDDL(self.schema))
            documents.write.save(
                format=self.store_format, mode="append", **self.options
            )

    def insert_missing(self, documents: DataFrame) -> None:
        """Insert only documents whose key is not stored yet, making the load idempotent."""
        key = self.key or "doc_id"
        existing_keys = self.read(documents.sparkSession).select(key)
        new_documents = materialize(documents.join(existing_keys, key, "left_anti"))
        if not new_documents.isEmpty():
            self.append(new_documents)

    def update(self, changes: DataFrame) -> None:
        """Apply the fields in `changes` to documents with matching keys. Does not upsert."""
        if not self.key:
            raise ValueError("Only a collection with a key can be updated.")
        if self.path:
            changed_fields = changes.drop(self.key).columns
            self.append(
                self.read(changes.sparkSession)
                .drop(*changed_fields)
                .join(changes, self.key)
            )
        else:
            options = {**self.options, **_UPDATE_OPTIONS, "idFieldList": self.key}
            changes.write.save(format=self.store_format, mode="append", **options)

    def replace(self, documents: DataFrame) -> None:
        """Replace the contents of a file-backed collection with `documents`."""
        if not self.path:
            raise ValueError(
                "Only a folder can be replaced; a database is never emptied."
            )
        self._files(documents.sparkSession).replace(documents)

    def _files(self, spark: SparkSession) -> Table:
        options = {"ignoreNullFields": "true", **self.options}
        key_cols = [self.key] if self.key else []
        return Table(
            spark, self.path, self.schema, key_cols, self.store_format, options
        )
