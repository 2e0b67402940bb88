"""Results kept as files, each with a manifest that names what it was made from.

Beside ``<name>`` lies ``<name>.manifest``: one JSON row with the key of the result's inputs, its
schema, its row count and the names of its files. A job reads a result back only if its key is still
the same and the files are those that the manifest lists, so a result that was written again
without its manifest, or cut off while it was written, is made anew.
"""

from __future__ import annotations

import json
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cordon.sources.sinks import write_csv
from cordon.sources.storage import listing
from cordon.sources.tables import read_csv

log = logging.getLogger("cordon")

_MANIFEST = "key string, schema string, rows long, files string"


class SavedResults:
    """The results below one folder, read back while their inputs are unchanged."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.kept: list[str] = []
        self.written: list[str] = []

    def _files(self, name: str) -> str:
        return json.dumps([(path.rsplit("/", 1)[-1], size) for path, size, _ in listing(self.spark, os.path.join(self.folder, name))])

    def _current(self, name: str, key: str):
        try:
            found = self.spark.read.schema(_MANIFEST).json(os.path.join(self.folder, f"{name}.manifest")).first()
        except AnalysisException:
            return None
        return found if found and found["key"] == key and found["files"] == self._files(name) else None

    def _note(self, name: str, key: str, schema: str, rows: int) -> None:
        row = self.spark.createDataFrame([(key, schema, rows, self._files(name))], _MANIFEST)
        row.coalesce(1).write.mode("overwrite").json(os.path.join(self.folder, f"{name}.manifest"))
        self.written.append(name)
        log.info("wrote %s: %d rows", name, rows)

    def table(self, name: str, key: str, make: Callable[[], DataFrame], order_by: Sequence[str] | None = None) -> DataFrame:
        """The result ``name`` from its CSV file; ``make`` is called only if the file isn't current."""
        found = self._current(name, key)
        path = os.path.join(self.folder, name)
        if found is None:
            df = make()
            schema = df.schema.json()
            self._note(name, key, schema, write_csv(df, path, order_by=order_by))
        else:
            schema = found["schema"]
            self._keep(name)
        return read_csv(self.spark, path, T.StructType.fromJson(json.loads(schema)))

    def layer(self, name: str, key: str, write: Callable[[str], int]) -> None:
        """A result that is only written, such as a map; ``write`` gets its path and returns the row count."""
        if self._current(name, key) is None:
            self._note(name, key, "", write(os.path.join(self.folder, name)))
        else:
            self._keep(name)

    def _keep(self, name: str) -> None:
        self.kept.append(name)
        log.info("kept %s: its inputs are unchanged", name)
