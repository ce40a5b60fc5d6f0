"""Size-bounded stratified sampling of labelled documents for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.workspace import materialize_and_measure, release

_SAMPLE_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class LabelledSample:
    """Sampled rows in a deterministic, seeded order, with binary ``labels`` and inverse sampling rate ``weights``.

    ``keys`` holds the ``row_key`` of each row.
    """

    rows: pa.Table
    labels: np.ndarray
    weights: np.ndarray
    keys: np.ndarray


def drop_conflicting_labels(labels: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` whose ``label`` is 0 or 1, dropping ids that have both."""
    mean_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    return mean_labels.filter(F.col("label").isin(0, 1)).withColumn(
        "label", F.col("label").cast("int")
    )


def stratified_sample(
    df: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    seed: int,
    text: str | None = None,
) -> LabelledSample:
    """Sample each class, limited to half of ``max_rows`` and half of ``max_bytes`` of untruncated ``text``.

    ``df`` has ``doc_id``, ``row_key`` and the feature columns; ``labels`` has ``doc_id`` and ``label``.
    Duplicate rows count once. Null ids, labels other than 0 and 1, and ids with conflicting labels are excluded.
    """
    valid_labels = drop_conflicting_labels(labels)
    text_bytes = F.coalesce(F.octet_length(text), F.lit(0)) if text else F.lit(0)
    keys = (
        df.select("doc_id", "row_key", text_bytes.alias("size"))
        .filter(F.col("size") <= max_bytes // 2)
        .distinct()
    )
    labelled_keys, metrics = materialize_and_measure(
        keys.join(valid_labels, "doc_id"),
        zeros=F.count_if(F.col("label") == 0),
        ones=F.count_if(F.col("label") == 1),
    )
    class_counts = np.array([metrics["zeros"], metrics["ones"]])
    sampled_keys = pa.concat_tables(
        _sample_keys(
            labelled_keys.filter(F.col("label") == label),
            total_rows,
            max_rows // 2,
            max_bytes // 2,
            seed,
        )
        for label, total_rows in enumerate(class_counts.tolist())
    )
    release(labelled_keys)

    broadcast_keys = F.broadcast(
        df.sparkSession.createDataFrame(
            sampled_keys, "row_key long, label int, draw long"
        )
    )
    sample = (
        df.drop("doc_id")
        .join(broadcast_keys, "row_key")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    sample_labels = sample["label"].to_numpy()
    class_weights = class_counts / np.maximum(
        np.bincount(sample_labels, minlength=2), 1
    )
    features = sample.drop_columns(["row_key", "label", "draw"])
    return LabelledSample(
        features,
        sample_labels,
        class_weights[sample_labels],
        sample["row_key"].to_numpy(),
    )


def _sample_keys(
    keys: DataFrame, total_rows: int, max_rows: int, max_bytes: int, seed: int
) -> pa.Table:
    """Select the keys with the smallest seeded hashes, filtering out hashes too large to be picked before sorting."""
    hashed_keys = keys.select(
        "row_key",
        "label",
        F.pmod(F.xxhash64("row_key", F.lit(seed)), _SAMPLE_HASH_RANGE).alias("draw"),
        "size",
    )
    candidates = hashed_keys.filter(
        F.col("draw") < (2 * max_rows + 100) / max(total_rows, 1) * _SAMPLE_HASH_RANGE
    )
    sampled_keys = candidates.orderBy("draw").limit(max_rows).toArrow()
    return sampled_keys.filter(
        np.cumsum(sampled_keys["size"].to_numpy(), dtype=np.int64) <= max_bytes
    ).drop_columns("size")
