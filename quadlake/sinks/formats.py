"""File formats for table storage. Writes never overwrite an existing folder."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with the read and write options needed for a lossless round trip."""

    name: str
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)

    def write(self, df: DataFrame, folder: str) -> None:
        """Write ``df`` to a new folder."""
        df.write.format(self.name).options(**self.write_options).save(folder)

    def read(
        self, spark: SparkSession, schema: str, folders: Sequence[str]
    ) -> DataFrame:
        """Read folders with an explicit schema."""
        reader = spark.read.format(self.name).options(**self.read_options)
        return reader.schema(schema).load(list(folders))


PARQUET = FileFormat("parquet")

# UTF-8 with a header and RFC 4180 quoting. Null is an empty field; an empty string is "".
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_DIALECT,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        # Limit file size because multiline CSV files are not splittable.
        "maxRecordsPerFile": 2_000_000,
    },
    read_options={
        **_CSV_DIALECT,
        "multiLine": True,
        "mode": "FAILFAST",
        # The default is NUL, which would strip NUL characters from quoted values.
        "charToEscapeQuoteEscaping": '"',
        # Use a sentinel that never occurs in the data; otherwise Spark also reads "" as null.
        "nullValue": uuid.uuid4().hex,
    },
)
