"""Adapter and quality trimming for read pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, left, length, split

from readloom.functions.dna import PHRED_OFFSET
from readloom.functions.letters import to_code_point_array
from readloom.operators.read_tallies import ADAPTERS

MIN_QUALITY = 20
MIN_LENGTH = 30


def _quality_trimmed_length(qual: Column, min_quality: int) -> Column:
    """Return the read length after trimming the suffix with the largest total quality deficit (shortest on ties)."""

    def compute_trimmed_lengths(qualities: pa.Array) -> pa.Array:
        code_points = to_code_point_array(qualities)
        prefix_sums = np.append(
            0,
            np.cumsum(code_points.codes.astype(np.int64) - PHRED_OFFSET - min_quality),
        )
        # The optimal trim keeps the prefix maximising sum(quality - min_quality). The low 32 bits hold its length.
        packed_scores = (
            (
                (
                    prefix_sums[1:]
                    - code_points.per_letter(prefix_sums[code_points.starts])
                )
                << 32
            )
            + code_points.offsets()
            + 1
        )
        best_scores = np.zeros(len(qualities), np.int64)
        is_nonempty = code_points.lengths > 0
        best_scores[is_nonempty] = np.maximum.reduceat(
            packed_scores, code_points.starts[is_nonempty]
        ).clip(0)
        return pa.array(best_scores.astype(np.int32))

    return arrow_udf(compute_trimmed_lengths, "int")(qual)


def trim_pairs(
    pairs: DataFrame, min_quality: int = MIN_QUALITY, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Trim each mate at its first adapter, then trim its low-quality tail, and count the bases removed by each step.

    Sequences must be upper-case. ``status`` is 'kept' if both mates retain at least ``min_length`` bases, else 'short'.
    """
    for mate in (1, 2):
        pairs = pairs.withColumn(
            f"insert_{mate}",
            length(split(f"seq_{mate}", "|".join(ADAPTERS.values()), 2)[0]),
        )
    trimmed_lengths = {
        f"good_{mate}": _quality_trimmed_length(
            left(f"qual_{mate}", f"insert_{mate}"), min_quality
        )
        for mate in (1, 2)
    }
    return pairs.withColumns(trimmed_lengths).selectExpr(
        "run_id",
        "read_name",
        *(
            f"left({field}_{mate}, good_{mate}) AS {field}_{mate}"
            for mate in (1, 2)
            for field in ("seq", "qual")
        ),
        "length(seq_1) - insert_1 + length(seq_2) - insert_2 AS adapter_bases",
        "insert_1 - good_1 + insert_2 - good_2 AS quality_bases",
        f"if(least(good_1, good_2) >= {min_length}, 'kept', 'short') AS status",
    )
