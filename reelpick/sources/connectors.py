"""Copy tables between a store and external systems, such as a document database or a search engine.

`connector` is any Spark data source name. Its JAR must be on the classpath, and `options` are passed through unchanged.
"""

from collections.abc import Mapping

from reelpick.sources.store import Store
from reelpick.sources.tables import Table


def import_table(
    out: Store, table: Table, connector: str, options: Mapping[str, str]
) -> None:
    """Overwrite a table in the store with data from an external system, read with the declared schema."""
    df = (
        out.spark.read.format(connector).schema(table.columns).options(**options).load()
    )
    out.replace(table, df)


def export_table(
    store: Store,
    table: Table,
    connector: str,
    options: Mapping[str, str],
    *,
    mode: str = "errorifexists"
) -> None:
    """Write a table from the store to an external system. `mode` is Spark's save mode."""
    store.read(table).write.format(connector).options(**options).mode(mode).save()
