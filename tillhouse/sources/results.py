"""Export query results for downstream tools in formats that round-trip losslessly."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.storage import (
    STAGING_OPTIONS,
    is_write_complete,
    validate_identifier,
    promote_staging_folder,
)

# By default, text formats truncate timestamps to milliseconds and use the session time zone.
TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# CSV follows RFC 4180. Null is written as an empty field and an empty string as a pair of quotes.
FORMAT_OPTIONS = {
    "csv": {
        **TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": TIMESTAMP_OPTIONS,
    "parquet": {},
}


class ResultStore:
    """Stores named query results at `<name>/<format>/` under a dedicated root folder.

    Each result is staged under `<name>/_drafts/` and promoted once complete, so a failed export
    leaves the previous one intact. Overwritten exports are archived under `<name>/_replaced/`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def export(self, name: str, df: DataFrame, file_format: str = "parquet") -> str:
        """Write a result in parallel, replacing any previous export, and return its folder."""
        folder = self._folder(name, file_format)
        result_root = f"{self.root}/{name}"
        attempt_id = f"{file_format}_{uuid4().hex}"
        staged = f"{result_root}/_drafts/{attempt_id}"
        df.write.save(
            staged, file_format, **STAGING_OPTIONS, **FORMAT_OPTIONS[file_format]
        )
        promote_staging_folder(
            self.spark, staged, folder, f"{result_root}/_replaced/{attempt_id}"
        )
        return folder

    def read(
        self, name: str, schema: StructType | str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read a completed export, failing on any row that does not match the schema."""
        folder = self._folder(name, file_format)
        if not is_write_complete(self.spark, folder):
            raise FileNotFoundError(f"{folder} is missing or unfinished")
        options = {**FORMAT_OPTIONS[file_format], "mode": "FAILFAST"}
        if file_format == "csv":
            # The reader replaces empty fields with `nullValue`, then converts any matching string
            # to null. A unique sentinel value preserves quoted empty strings.
            options |= {"multiLine": "true", "nullValue": uuid4().hex}
        return self.spark.read.load(folder, file_format, schema, **options)

    def _folder(self, name: str, file_format: str) -> str:
        if file_format not in FORMAT_OPTIONS:
            raise ValueError(
                f"format must be one of {', '.join(FORMAT_OPTIONS)}, not {file_format!r}"
            )
        return f"{self.root}/{validate_identifier(name)}/{file_format}"
