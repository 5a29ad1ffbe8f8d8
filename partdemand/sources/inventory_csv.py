"""CSV sink for appending rated offers."""

from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partdemand.sources import schemas
from partdemand.sources.store import Store

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
RECORDS_PER_FILE = 2_000_000

_LINE_TERMINATOR = "\r\n"


class InventoryCsv(Store):
    """Headerless UTF-8 CSV store (RFC 4180): quantity, mfg, company, country, rating, part_id.

    The rating date, `as_of`, is a partition column, so it appears in the directory name rather
    than in the records. Files keep the `.txt` extension from Spark's text writer.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{schemas.INVENTORY}, as_of date", partition_by=["as_of"]
        )

    def written_parts(self, as_of: date) -> DataFrame:
        """Return the part IDs that batch jobs wrote for `as_of`, from each batch's key index."""
        index_paths = (
            f"{batch_path}/_parts/as_of={as_of}"
            for batch_path in self.batches().values()
        )
        existing_paths = list(filter(self._exists, index_paths))
        schema = StructType.fromDDL("part_id string")
        if not existing_paths:
            return self._no_rows(schema)
        return self.spark.read.schema(schema).parquet(*existing_paths)

    def _save(self, df: DataFrame, path: str) -> None:
        # Write as text: Spark's CSV writer would also convert LF inside quoted fields to CRLF.
        fields = [
            _escape_csv_field(name)
            for name in self.schema.names
            if name not in self.partition_by
        ]
        writer = self._writer(df.select(F.concat_ws(",", *fields), *self.partition_by))
        writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
            path, lineSep=_LINE_TERMINATOR
        )
        if not self.is_streamed():
            part_ids = df.select("part_id", *self.partition_by).distinct()
            self._writer(part_ids).parquet(f"{path}/_parts")

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.csv(paths, escape='"', multiLine=True, lineSep=_LINE_TERMINATOR)


def _escape_csv_field(column_name: str) -> Column:
    value = F.coalesce(F.col(column_name).cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    # Quote a leading U+FEFF so it is not read as a byte order mark at the start of a file.
    return F.when(value.rlike(r'[,"\r\n]|\A\uFEFF'), quoted).otherwise(value)
