"""A layer as a Delta table. The session must be set up for Delta."""

from __future__ import annotations

from pyspark.sql import DataFrame

from viewmill.sources.atomic import LoadId
from viewmill.sources.tables import Table


class DeltaTable(Table):
    """The changes of an `AtomicTable`, left to Delta's own log to make atomic and repeatable."""

    def append(
        self, rows: DataFrame, load: LoadId | None = None, instead_of: str | None = None
    ) -> None:
        """Append `rows`. There are no named parts, so nothing makes way for them."""
        retry = {"txnAppId": load.source, "txnVersion": load.sequence} if load else {}
        rows.write.format("delta").options(**retry).mode("append").save(self.path)

    def replace(self, rows: DataFrame) -> None:
        """Make `rows` the whole content. Delta keeps the files of earlier versions."""
        rows.write.format("delta").mode("overwrite").save(self.path)

    def has_applied(self, load: LoadId) -> bool:
        raise RuntimeError(
            f"let the stream of {self.path} finish its batch {load.sequence} first"
        )
