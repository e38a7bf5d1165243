"""Copy-number calling per gene and run, from read counts in the gene and its flanking windows.

A window's expected count is the run's genome-wide baseline density times a bias estimated from the other runs. The
bias accounts for GC content, repeats and assembly gaps. Both terms are trimmed means over the counts near the
median, which makes them robust to copy-number-altered regions and outlier runs.

Counts follow a negative binomial distribution around the expected value. They are down-weighted in runs that are
overdispersed, for example by mate pairs or unmarked duplicates. A hidden Markov model (HMM) over the windows lets
flanks that share a gene's loss or gain contribute evidence.

The normal copy number is two, and calls have no upper limit.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    expr,
    inline,
    monotonically_increasing_id,
)

from readloom.execution import (
    broadcast_if_small,
    broadcast_staged_if_small,
    checkpoint,
    get_shuffle_partitions,
    stage,
)
from readloom.operators.coverage import filter_coverage_records
from readloom.operators.genes import clip_genes_to_contigs
from readloom.operators.genome import TILE_SIZE, Genome
from readloom.operators.intervals import overlap_join

NORMAL_COPY_NUMBER = 2
FLANK_WINDOWS = 3
FLANK_WINDOW_SIZE = 500

# Prior probabilities of 0 to 5 copies and of 6+, and the probability that a window inherits its neighbour's state.
_PRIOR = np.array([0.005, 0.005, 0.976, 0.005, 0.005, 0.002, 0.002])
_STATE_PERSISTENCE = 0.5
# Fraction of the normal count that a deleted window still receives from mismapped reads.
_MISMAPPED_FRACTION = 0.02
# Pseudocount, in records, that shrinks a window's bias towards its median.
_PRIOR_PSEUDOCOUNT = 5
# Squared coefficient of variation of a window's bias across runs.
_BIAS_DISPERSION = 0.005
_MEDIAN_TOLERANCE = 0.25
_MEDIAN_CHI_SQUARED = 0.455
_WINDOWS_PER_GENE = 2 * FLANK_WINDOWS + 1
_EVIDENCE_COLUMNS = ("observed", "expected", "shape", "clumping")
# Number of (window, run) counts that one task can sort in memory.
_CELLS_PER_TASK = 500_000


def _build_gene_windows(gene_models: DataFrame, genome: Genome) -> DataFrame:
    """Expand each gene into window 0 (the gene itself) and the numbered flanking windows on either side."""
    window_size = FLANK_WINDOW_SIZE
    start_sql = f"if(window_no > 0, end_pos + (window_no - 1) * {window_size} + 1, start_pos + window_no * {window_size})"
    end_sql = f"if(window_no < 0, start_pos + (window_no + 1) * {window_size} - 1, end_pos + window_no * {window_size})"
    return (
        clip_genes_to_contigs(gene_models, genome)
        .join(genome.contigs, "contig_id")
        .withColumn(
            "window_no", expr(f"explode(sequence({-FLANK_WINDOWS}, {FLANK_WINDOWS}))")
        )
        .withColumns(
            {
                "start_pos": expr(f"greatest({start_sql}, 1)"),
                "end_pos": expr(f"least({end_sql}, length)"),
            }
        )
        .filter("start_pos <= end_pos")
        .drop("contig", "length")
    )


def _is_near_median_sql(count: str, median: str) -> str:
    """Return a SQL predicate for whether a count is within sampling noise plus a moderate bias of the median."""
    return f"abs({count} - {median}) <= {_MEDIAN_TOLERANCE}D * {median} + 3 * sqrt({median} + 1)"


def _estimate_baseline_densities(read_starts: DataFrame, genome: Genome) -> DataFrame:
    """Estimate each run's ``density`` of read starts from the genome tiles whose count is near the run's median."""
    genome_length = genome.contigs.agg(F.sum("length")).first()[0] or 0
    rate_histogram = (
        read_starts.groupBy(
            "run_id",
            "contig_id",
            "length",
            expr(f"(pos - 1) div {TILE_SIZE} AS tile_no"),
        )
        .count()
        .selectExpr("*", f"least(length - tile_no * {TILE_SIZE}, {TILE_SIZE}) AS bases")
        .groupBy("run_id", expr(f"count * {TILE_SIZE} div bases AS rate"))
        .agg(expr("sum(count) AS records"), expr("sum(bases) AS bases"))
    )
    # Accumulate in descending order of rate, so that empty tiles need not be materialised.
    reaches_half_sql = f"2 * sum(bases) OVER (PARTITION BY run_id ORDER BY rate DESC) >= {genome_length} AS reaches_half"
    outlier_filter_sql = f"FILTER (WHERE NOT {_is_near_median_sql('rate', 'median')})"
    empty_bases_sql = f"if({_is_near_median_sql('0', 'max(median)')}, {genome_length} - sum(bases), 0)"
    return (
        rate_histogram.selectExpr("*", reaches_half_sql)
        .selectExpr(
            "*", "max(if(reaches_half, rate, 0)) OVER (PARTITION BY run_id) AS median"
        )
        .groupBy("run_id")
        .agg(
            expr(
                f"sum(records) - coalesce(sum(records) {outlier_filter_sql}, 0) AS records"
            ),
            expr(
                f"sum(bases) - coalesce(sum(bases) {outlier_filter_sql}, 0) + {empty_bases_sql} AS bases"
            ),
        )
        .selectExpr("run_id", "greatest(records, 1) / bases AS density")
    )


def _compute_window_counts(
    alignments: DataFrame, gene_models: DataFrame, genome: Genome
) -> DataFrame:
    """Compute the ``observed`` and ``expected`` counts and the negative binomial ``shape`` per run and window.

    The run-by-window matrix can be larger than the input, so only non-zero counts are staged and shuffled. Zeros
    are filled in after repartitioning by gene, and all per-gene work stays within that partition.
    """
    window_keys = ["gene_id", "window_no"]
    windows = checkpoint(_build_gene_windows(gene_models, genome))
    read_starts = (
        filter_coverage_records(alignments, genome)
        .filter("pos <= length")
        .select("run_id", "contig_id", "length", "pos")
    )
    runs = checkpoint(
        _estimate_baseline_densities(read_starts, genome).withColumn(
            "run_no", monotonically_increasing_id()
        )
    )
    observed_counts = (
        overlap_join(
            read_starts.join(broadcast_staged_if_small(runs), "run_id"),
            "pos",
            "pos",
            windows,
            on="contig_id",
        )
        .groupBy(*window_keys, "run_no")
        .count()
        .groupBy(*window_keys)
        .agg(expr("collect_list(struct(run_no, count)) AS counts"))
    )
    sparse_counts = windows.join(observed_counts, window_keys, "left").selectExpr(
        *window_keys, "end_pos - start_pos + 1 AS bases", "counts"
    )
    num_partitions = max(
        get_shuffle_partitions(windows),
        windows.count() * runs.count() // _CELLS_PER_TASK,
    )
    densify_sql = """
        inline(map_values(map_zip_with(runs, map_from_entries(coalesce(counts, array())), (run_no, run, count) ->
            struct(run.run_id AS run_id, coalesce(count, 0) AS observed, run.density * bases AS even))))
    """
    densities = runs.agg(
        expr("map_from_entries(collect_list(struct(run_no, struct(run_id, density))))")
    )
    over_cohort_sql = "OVER (PARTITION BY gene_id, window_no)"
    cohort_stats = (
        stage(sparse_counts.filter("gene_id IS NOT NULL"))
        .repartition(num_partitions, "gene_id")
        .withColumn("runs", densities.scalar())
        .selectExpr(*window_keys, densify_sql)
        .selectExpr(
            "*",
            f"approx_percentile((observed + 1) / (even + 1), 0.5) {over_cohort_sql} AS median",
        )
        .selectExpr(
            "*", f"int({_is_near_median_sql('observed', 'median * even')}) AS usual"
        )
        .selectExpr(
            "*",
            *(
                f"sum(usual * {name}) {over_cohort_sql} AS all_{name}"
                for name in ("observed", "even")
            ),
        )
    )
    return cohort_stats.selectExpr(
        *window_keys,
        "run_id",
        "observed",
        f"all_observed - usual * observed + {_PRIOR_PSEUDOCOUNT} AS support",
        f"1 / (1 / support + {_BIAS_DISPERSION}D) AS shape",
        f"even * support / (all_even - usual * even + {_PRIOR_PSEUDOCOUNT} / median) AS expected",
    )


def _with_overdispersion(counts: DataFrame) -> DataFrame:
    """Add ``clumping``, each run's overdispersion factor, estimated from its median squared Pearson residual."""
    squared_residual_sql = (
        "pow(observed - expected, 2) / (expected + expected * expected / shape)"
    )
    overdispersion_sql = f"greatest(approx_percentile({squared_residual_sql}, 0.5) / {_MEDIAN_CHI_SQUARED}D, 1) AS clumping"
    return counts.join(
        broadcast_if_small(counts.groupBy("run_id").agg(expr(overdispersion_sql))),
        "run_id",
    )


def _infer_copy_number(windows: pa.Array) -> pa.Array:
    """Return the gene window's most probable copy number and its posterior, by belief propagation from both flanks."""
    flat_windows = windows.flatten()
    row_indices = np.repeat(np.arange(len(windows)), windows.value_lengths().to_numpy())
    window_indices = flat_windows.field("window_no").to_numpy() + FLANK_WINDOWS
    observed, expected, shape, overdispersion = (
        flat_windows.field(name).to_numpy()[:, None] for name in _EVIDENCE_COLUMNS
    )
    # The last state is open-ended: it takes the copy number of 6 or more that best fits the gene window.
    copy_numbers = np.tile(np.arange(len(_PRIOR)), (len(windows), 1))
    is_gene = window_indices == FLANK_WINDOWS
    copy_numbers[row_indices[is_gene], -1] = np.maximum(
        np.rint(NORMAL_COPY_NUMBER * observed / expected)[is_gene, 0], len(_PRIOR) - 1
    )
    means = expected * np.maximum(
        copy_numbers[row_indices] / NORMAL_COPY_NUMBER, _MISMAPPED_FRACTION
    )
    log_likelihood = (
        observed * np.log(means) - (observed + shape) * np.log(shape + means)
    ) / overdispersion
    emissions = np.ones((_WINDOWS_PER_GENE, len(windows), len(_PRIOR)))
    emissions[window_indices, row_indices] = np.exp(
        log_likelihood - log_likelihood.max(axis=1, keepdims=True)
    )

    belief = _PRIOR * emissions[FLANK_WINDOWS]
    for flank in (emissions[:FLANK_WINDOWS], emissions[:FLANK_WINDOWS:-1]):
        message = 1
        for emission in flank:
            message = (
                _STATE_PERSISTENCE * message * emission
                + (1 - _STATE_PERSISTENCE) * (message * emission) @ _PRIOR[:, None]
            )
        belief = belief * message
    calls = copy_numbers[np.arange(len(windows)), belief.argmax(axis=1)]
    columns = [calls.astype(np.int32), belief.max(axis=1) / belief.sum(axis=1)]
    return pa.StructArray.from_arrays(columns, ["copy_number", "confidence"])


def call_copy_numbers(
    alignments: DataFrame, gene_models: DataFrame, genome: Genome
) -> DataFrame:
    """Return ``observed``, ``expected``, ``copy_number``, ``confidence`` and ``verdict`` per gene and mapped run."""
    counts = _with_overdispersion(
        _compute_window_counts(alignments, gene_models, genome)
    )
    infer_udf = arrow_udf(_infer_copy_number, "copy_number int, confidence double")
    verdict_sql = f"if(copy_number = {NORMAL_COPY_NUMBER}, 'normal', if(copy_number < {NORMAL_COPY_NUMBER}, 'loss', 'gain'))"
    return (
        counts.groupBy("gene_id", "run_id")
        .agg(
            expr("sum(observed) FILTER (WHERE window_no = 0) AS observed"),
            expr("sum(expected) FILTER (WHERE window_no = 0) AS expected"),
            expr(
                f"collect_list(struct(window_no, {', '.join(_EVIDENCE_COLUMNS)})) AS windows"
            ),
        )
        .select(
            "gene_id",
            "run_id",
            "observed",
            "expected",
            inline(array(infer_udf("windows"))),
        )
        .withColumn("verdict", expr(verdict_sql))
    )
