"""Replay a stored table through a streaming job in arrival order.

A replay commits its plan to the store, stages all deliveries and publishes them with a single rename, then
moves them into the inbox one at a time. Each step is atomic, so a replay can be interrupted and resumed anywhere.
"""

import json
import math
import posixpath
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import files
from quotemill.session import clone_session, tasks_for_rows
from quotemill.sources.tables import InputTable
from quotemill.workspace import new_scratch_path

MIN_DELIVERIES = 3
DELIVERY_BYTES = 64 << 30

_QUANTILE_ACCURACY_PER_DELIVERY = 20
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32


def assign_delivery_number(arrival_col: str, cutoffs: Sequence[str]) -> Column:
    """Return each row's zero-based delivery number: the count of ``cutoffs`` earlier than its ``arrival_col``."""
    return F.size(
        F.filter(
            F.lit(list(cutoffs)).cast("array<timestamp_ntz>"),
            lambda cutoff: cutoff < F.col(arrival_col),
        )
    )


@dataclass(frozen=True)
class ReplaySpec:
    """Replay configuration for the ``follow`` job: its input ``table``, ``arrival`` time column and ``columns``."""

    follow: Callable[..., DataFrame]
    table: InputTable
    arrival: str
    columns: Sequence[str]

    def run(
        self,
        spark: SparkSession,
        data_dir: str,
        store: str | None,
        num_deliveries: int,
        delivery_bytes: int,
    ) -> DataFrame:
        """Replay the table into ``<store>/inbox``, run the job after each delivery, and return its result.

        ``num_deliveries`` is a minimum, raised as needed to limit each delivery to about ``delivery_bytes`` of input.
        An interrupted replay resumes where it stopped, and rerunning a completed one is a no-op. A store populated
        from any other source is rejected. Afterwards the job can continue with live files in the same inbox.
        """
        store = store or new_scratch_path(spark, "stream")
        staging_dir = posixpath.join(store, "_waiting")
        inbox = posixpath.join(store, "inbox")
        df = self.table.read(spark, data_dir)
        num_deliveries = max(
            num_deliveries,
            math.ceil(files.size(spark, self.table.path(data_dir)) / delivery_bytes),
        )
        cutoffs, row_count = self._committed_cuts(df, store, num_deliveries)
        if not files.exists(spark, staging_dir):
            temp_dir = f"{staging_dir}-{uuid.uuid4().hex}"
            self._stage(spark, data_dir, row_count, cutoffs, temp_dir)
            files.rename(spark, temp_dir, staging_dir)

        pending = sorted(
            int(name.partition("=")[2])
            for name in files.list_names(spark, staging_dir)
            if "=" in name
        )
        is_resuming = files.exists(spark, inbox)
        files.make_folder(spark, inbox)
        with tasks_for_rows(spark, row_count // (len(cutoffs) + 1)):
            if is_resuming or not pending:
                result = self.follow(spark, inbox, store=store)
            for number in pending:
                delivery_dir = posixpath.join(staging_dir, f"delivery={number}")
                files.rename(
                    spark, delivery_dir, posixpath.join(inbox, f"replayed-{number}")
                )
                result = self.follow(spark, inbox, store=store)
        return result

    def _stage(
        self,
        spark: SparkSession,
        data_dir: str,
        row_count: int,
        cutoffs: Sequence[str],
        path: str,
    ) -> None:
        """Write the table partitioned by delivery. Concurrent output writers let tasks skip sorting their rows.

        Spark reads that setting at both planning and write time, so it must not change in between.
        """
        session = clone_session(spark, {_OPEN_FILES_SETTING: str(_MAX_OPEN_FILES)})
        delivery = assign_delivery_number(self.arrival, cutoffs).alias("delivery")
        with tasks_for_rows(session, row_count):
            df = self.table.read(session, data_dir).select(*self.columns, delivery)
            df.write.partitionBy("delivery").parquet(path)

    def _committed_cuts(
        self, df: DataFrame, store: str, num_deliveries: int
    ) -> tuple[list[str], int]:
        """Load or create the store's replay plan, and return its cutoffs and the row count.

        The cutoffs are the last arrival time in each delivery except the final one.
        """
        spark = df.sparkSession
        plan_path = posixpath.join(store, "_replay.json")
        quantiles = [number / num_deliveries for number in range(1, num_deliveries + 1)]
        row_count, digest, cutoffs = df.agg(
            F.count("*"),
            F.sum(F.xxhash64(self.arrival, *self.columns).cast("decimal(19,0)")).cast(
                "string"
            ),
            F.percentile_approx(
                self.arrival,
                quantiles,
                _QUANTILE_ACCURACY_PER_DELIVERY * num_deliveries,
            ).cast("array<string>"),
        ).first()
        fingerprint = {"job": self.follow.__name__, "rows": row_count, "digest": digest}
        if not files.list_names(spark, store):
            files.publish_text(
                spark,
                plan_path,
                json.dumps({"source": fingerprint, "ends": (cutoffs or [])[:-1]}),
            )
        plan = (
            json.loads(files.read_text(spark, plan_path))
            if files.exists(spark, plan_path)
            else {}
        )
        if plan.get("source") != fingerprint:
            raise FileExistsError(
                f"a replay would add its rows to those from another source in {store}"
            )
        return plan["ends"], row_count
