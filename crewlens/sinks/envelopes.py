"""Write tables as JSON Lines envelopes: {"source": ..., "total_records": n, "data": [...]}."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, size
from pyspark.sql.types import ArrayType

from crewlens.schemas import build_schema

RECORDS_PER_ENVELOPE = 1000


def write_envelopes(
    records: DataFrame,
    source: str,
    location: str,
    page_size: int = RECORDS_PER_ENVELOPE,
) -> DataFrame:
    """Write envelopes of at most `page_size` records and read them back.

    Each task paginates its own partition, so there is no shuffle and envelope size stays bounded
    regardless of table size or duplicate records.
    """

    def paginate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = [*range(0, batch.num_rows, page_size), batch.num_rows]
            pages = pa.ListArray.from_arrays(offsets, batch.to_struct_array())
            yield pa.record_batch({"data": pages})

    envelopes = records.mapInArrow(
        paginate, build_schema(data=ArrayType(records.schema))
    ).select(
        lit(source).alias("source"),
        size("data").cast("long").alias("total_records"),
        "data",
    )
    envelopes.write.json(location, ignoreNullFields=False)
    return records.sparkSession.read.json(location, envelopes.schema, mode="FAILFAST")
