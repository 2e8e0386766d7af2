"""Access to the warehouse source tables of one reporting run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from campuslens.sources.schemas import SOURCE_SCHEMAS, schema_of


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Turn empty strings into NULL in every string column.

    Source systems store "no value" as either NULL or an empty string; the
    reports treat both as missing.  The rewrite is a projection, so filters
    on other columns still reach the Parquet scan.
    """
    return df.select([
        F.nullif(F.col(f.name), F.lit("")).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


class Warehouse:
    """Source tables of one reporting run, read from a folder of Parquet tables.

    ``root`` holds one Parquet file or folder per table, named
    ``<table>.parquet`` by default.  Each table is read once per Warehouse with
    its declared schema and empty strings turned into NULL; the DataFrames are
    lazy, so a report only scans the columns and row groups it needs.
    """

    def __init__(self, spark: SparkSession, root: str, layout: str = "{root}/{name}.parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout
        self._tables: dict[str, DataFrame] = {}
        self._row_counts: dict[str, int] = {}
        self._shared: dict[str, DataFrame] = {}
        # When set, moment-independent intermediates (activity aggregates) are
        # written once and reused by every reporting moment of a run.
        self.share_intermediates = False

    def path(self, name: str) -> str:
        return self.layout.format(root=self.root, name=name)

    def table(self, name: str) -> DataFrame:
        """Source table ``name`` with its declared schema and blanks as NULL."""
        if name not in self._tables:
            if name not in SOURCE_SCHEMAS:
                raise KeyError(f"unknown source table {name!r}")
            raw = self.spark.read.schema(schema_of(name)).parquet(self.path(name))
            self._tables[name] = blanks_to_null(raw)
        return self._tables[name]

    def row_count(self, name: str) -> int:
        """Rows of source table ``name``, counted once per Warehouse.

        Used to prove that a dimension table is small enough to broadcast;
        Parquet answers the count from its footers without reading columns.
        """
        if name not in self._row_counts:
            self._row_counts[name] = self.table(name).count()
        return self._row_counts[name]

    def dimension(self, df: DataFrame, source: str) -> DataFrame:
        """``df``, derived from dimension table ``source``, marked for broadcast if small."""
        from campuslens.operators.joins import broadcast_within

        return broadcast_within(df, self.row_count(source))

    def shared(self, key: str, build) -> DataFrame:
        """``build()``, written once per Warehouse when intermediates are shared."""
        if not self.share_intermediates:
            return build()
        if key not in self._shared:
            from campuslens.operators.reuse import materialize

            self._shared[key] = materialize(build())
        return self._shared[key]

    def sql(self, text: str, **args) -> DataFrame:
        """Run Spark SQL over the source tables, registered as temporary views by name.

        Views carry the declared schemas with empty strings as NULL, so ad-hoc
        queries see the same rows as the reports.  ``args`` are named
        parameters (``:name`` in the text).
        """
        for name in SOURCE_SCHEMAS:
            self.table(name).createOrReplaceTempView(name)
        return self.spark.sql(text, args=args or None)

    def raw(self, name: str) -> DataFrame:
        """Source table ``name`` as stored: declared schema, empty strings kept."""
        return self.spark.read.schema(schema_of(name)).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


class FrameSource(Warehouse):
    """Source tables given as DataFrames, e.g. built in a test or by another job."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        super().__init__(spark, "")
        self._raw: dict[str, DataFrame] = {}
        for name, df in frames.items():
            want = schema_of(name)
            cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in want.fields]
            self._raw[name] = df.select(cols)
            self._tables[name] = blanks_to_null(self._raw[name])

    def raw(self, name: str) -> DataFrame:
        return self._raw[name]

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            raise KeyError(f"table {name!r} was not supplied")
        return self._tables[name]
