import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparing import read_rows
from tests.llm.corpus import CLASHING_COLUMNS


@pytest.fixture
def table_of(spark):
    """Return a factory that builds a three-partition DataFrame from rows.

    It adds extra columns whose names collide with the operators' internal columns.
    """

    def make_df(rows, schema="doc_id long, text string"):
        schema = StructType.fromDDL(schema)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        )
        extra_columns = (lit("extra").alias(name) for name in CLASHING_COLUMNS)
        return (
            spark.createDataFrame(table, schema)
            .repartition(3)
            .select("*", *extra_columns)
        )

    return make_df


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    """Return the sample documents as (doc_id, text, lang, source, n_chars) rows."""
    return read_rows(sample_dir, "documents")
