"""Select documents that resemble a target distribution using importance resampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.documents import column, text_or_empty
from tillmark.llm.ngram_ratio import NgramRatio
from tillmark.llm.tasks import map_texts
from tillmark.operators.ordering import with_row_number
from tillmark.scratch import materialize

_RESULT_COLUMNS = ("n_features", "log_weight", "priority", "draw", "kept")


def gumbel_noise(*seeds: Column | str) -> Column:
    """Return standard Gumbel noise derived only from ``seeds``, so task retries reproduce it."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / 2.0**52
    return -F.log(-F.log(uniform))


def importance_sample(
    docs: DataFrame,
    model: NgramRatio,
    sample_size: int,
    seed: int = 0,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Sample ``sample_size`` rows without replacement, in proportion to their importance weights.

    Uses the Gumbel top-k trick, which is exact: add Gumbel noise to the log-weights and take the
    highest. Rows are ranked with a distributed sort, so ``sample_size`` may be as large as the
    corpus; a larger value keeps all rows. Every row is returned with ``n_features``,
    ``log_weight``, its noisy ``priority``, its 1-based rank (``draw``) and a ``kept`` flag.

    A text with no words has log-weight 0. Duplicate rows get the same noise and consecutive ranks.
    """
    passthrough_cols = [
        column(name) for name in carry if name.lower() not in _RESULT_COLUMNS
    ]
    noise = gumbel_noise(F.lit(seed), "doc_id", text_or_empty())
    inputs = docs.select(
        "text", F.struct(*passthrough_cols).alias("row"), noise.alias("noise")
    )
    weighted = map_texts(
        inputs, model.weigh, "n_features long, log_weight double", ["row", "noise"]
    )
    scored = materialize(
        weighted.withColumn("priority", F.col("log_weight") + F.col("noise"))
    )
    ranked = with_row_number(scored, [F.desc("priority"), "noise"], "draw")
    return ranked.withColumn("kept", F.col("draw") <= sample_size).select(
        "row.*", *_RESULT_COLUMNS
    )
