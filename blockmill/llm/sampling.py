"""Size-bounded stratified sampling of full texts for training classifiers."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HASH_VALUES = 2**53
_ROW_OVERHEAD = 32
# Oversample so that the byte budget is filled even if many texts are duplicates.
_OVERSAMPLING_FACTOR = 4


def sample_by_class(df: DataFrame, max_bytes: int, max_classes: int) -> DataFrame:
    """Sample distinct `text` values for each non-null `label`, up to `max_bytes` in total.

    The byte budget is split equally between classes. Texts are never truncated, so any text larger
    than its class's budget is excluded. `draw` is a hash of the text, making the sample independent
    of ids, order and partitioning. Raises ValueError if there are more than `max_classes` labels.
    """
    candidates = df.filter("label IS NOT NULL AND text IS NOT NULL").selectExpr(
        "label",
        "text",
        f"octet_length(text) + {_ROW_OVERHEAD}L AS size",
        f"pmod(xxhash64(text), {_HASH_VALUES}) / {_HASH_VALUES} AS draw",
    )
    class_sizes = (
        candidates.groupBy("label").agg(F.sum("size")).limit(max_classes + 1).collect()
    )
    if len(class_sizes) > max_classes:
        raise ValueError(f"There are more than {max_classes} classes")
    if not class_sizes:
        return candidates.select("label", "draw", "text").limit(0)
    class_budget = max_bytes // len(class_sizes)
    target_bytes = _OVERSAMPLING_FACTOR * class_budget
    rates = [
        F.lit(value)
        for label, size in class_sizes
        for value in (label, target_bytes / size)
    ]
    sampled = candidates.filter(
        (F.col("draw") < F.create_map(*rates)[F.col("label")])
        & (F.col("size") <= class_budget)
    )
    class_window = Window.partitionBy("label").orderBy("draw")
    return (
        sampled.distinct()
        .withColumn("filled", F.sum("size").over(class_window))
        .filter(F.col("filled") <= class_budget)
        .select("label", "draw", F.make_valid_utf8("text").alias("text"))
    )


def collect_texts_by_class(sample: pa.Table) -> dict[object, pa.Array]:
    """Return the sampled texts for each label, ordered by `draw`."""
    sample = sample.sort_by("draw")
    return {
        label: sample["text"].filter(pc.equal(sample["label"], label)).combine_chunks()
        for label in sorted(sample["label"].unique().to_pylist())
    }
