"""Reader for the archive: stored pages, fetch logs, images, rules and legacy CSV lines under one root directory."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.operators.dating import EvidenceLogs
from lossledger.operators.skew import spread
from lossledger.schemas import SCHEMAS
from lossledger.storage import table_path


@dataclass(frozen=True)
class Archive:
    """Exposes all fetched and manually maintained source data as DataFrames."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        """Read ``<root>/<name>.parquet`` with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            table_path(self.root, name)
        )

    def instalments(self, name: str, num_batches: int) -> list[DataFrame]:
        """Split a table into ``num_batches`` disjoint batches of roughly equal size, in arrival order.

        Arrival order is given by ``page_id`` for pages, and by the row index within the file for logs.
        """
        if num_batches < 1:
            raise ValueError("at least one instalment is needed")
        df = self.table(name)
        arrival_order = F.col(
            "page_id" if "page_id" in df.columns else "_metadata.row_index"
        )
        quantiles = [i / num_batches for i in range(1, num_batches + 1)]
        upper_bounds = (
            df.agg(F.percentile_approx(arrival_order, quantiles)).first()[0]
            or [0] * num_batches
        )
        bound_conditions = [
            F.lit(True),
            *(arrival_order > bound for bound in upper_bounds[:-1]),
            F.lit(False),
        ]
        return [
            df.filter(above_lower & ~above_upper)
            for above_lower, above_upper in pairwise(bound_conditions)
        ]

    def listing_pages(self) -> DataFrame:
        return spread(self.table("listing_pages"), "page_id")

    def picture_files(self) -> DataFrame:
        return spread(self.table("picture_files"), "url")

    def legacy_lines(self) -> DataFrame:
        return spread(self.table("legacy_csv_lines"))

    def ocr_texts(self) -> DataFrame:
        return spread(self.table("ocr_texts"))

    def picture_logs(self) -> tuple[DataFrame, DataFrame]:
        """Return the OCR texts and file headers used to determine an image's date."""
        return self.ocr_texts(), self.table("link_headers")

    def evidence(self) -> EvidenceLogs:
        return EvidenceLogs(*self.picture_logs(), self.table("post_pages"))
