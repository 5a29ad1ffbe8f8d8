"""Parse HTML pages with a native fast path and a Python fallback, in one scan with no shuffle.

Spark expressions parse every page and flag those they cannot parse as a browser would. Only
flagged pages are sent to a Python UDF for repair, then processed by the same extraction
expressions. For all other pages the UDF receives null, and only their extracted fields are
buffered while it runs.
"""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from partdemand.functions import markup, tree_repair

# Pickle the repair module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tree_repair)


def read_html(pages: DataFrame, **fields: Column) -> DataFrame:
    """Replace the `html` column with the extracted `fields`. Supports streaming DataFrames.

    Each field is an expression over `document` and `ends_inside` (see `markup.scan`) and the
    page's own columns.
    """
    passthrough_columns = [name for name in pages.columns if name != "html"]
    content = F.struct(*(value.alias(name) for name, value in fields.items()))
    needs_repair = F.col("needs_repair")
    fast_path = F.struct(
        F.when(~needs_repair, content).alias("content"),
        F.when(needs_repair, F.col("html")).alias("html"),
    )
    return (
        pages.select("*", _evaluate_once(markup.scan("html")))
        .select(*passthrough_columns, _evaluate_once(fast_path))
        .select("*", _evaluate_once(_repair_html(F.col("html"))))
        .select(*passthrough_columns, _evaluate_once(F.coalesce("content", content)))
    )


def _evaluate_once(struct: Column) -> Column:
    """Expand a struct through a generator, which Spark neither moves nor inlines into filters."""
    return F.inline(F.array(struct))


def _repair_html(html: Column) -> Column:
    repair = tree_repair.repair
    field_names = ("document", "ends_inside")
    arrow_type = pa.struct([(name, pa.string()) for name in field_names])

    def repair_batch(pages: pa.Array) -> pa.Array:
        results = [
            (None, None) if page is None else repair(page) for page in pages.to_pylist()
        ]
        return pa.array(results, arrow_type)

    schema = StructType([StructField(name, StringType()) for name in field_names])
    return F.arrow_udf(repair_batch, schema)(html)
