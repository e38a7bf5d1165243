"""Contig abundance estimation that allocates multi-mapping reads by expectation-maximisation (EM).

Reads with the same candidate contigs form an equivalence class, so EM iterates over classes instead of reads.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readloom.execution import checkpoint, stage
from readloom.functions.cigar import is_aligned
from readloom.functions.flags import (
    QC_FAILED,
    SUPPLEMENTARY,
    flag_filter_sql,
    mate_number,
)

ITERATIONS = 20


def _build_equivalence_classes(alignments: DataFrame, contigs: DataFrame) -> DataFrame:
    """Return one row per equivalence class and candidate contig, with the class's ``reads`` and ``candidates`` counts."""
    classes = checkpoint(
        alignments.filter(
            expr(flag_filter_sql(lacks=QC_FAILED | SUPPLEMENTARY)) & is_aligned()
        )
        .join(contigs.filter("length > 0"), "contig")
        .groupBy("run_id", "read_name", mate_number())
        .agg(expr("sort_array(collect_set(contig_id)) AS contig_ids"))
        .groupBy("run_id", "contig_ids")
        .agg(expr("count(*) AS reads"))
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS class_id",
            "size(contig_ids) AS candidates",
        )
    )
    class_contigs = classes.selectExpr(
        "* EXCEPT (contig_ids)", "explode(contig_ids) AS contig_id"
    )
    return class_contigs.join(contigs, "contig_id")


def estimate_abundance(
    alignments: DataFrame, contigs: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Return ``unique_reads``, ``shared_reads`` and the EM-allocated ``estimated_reads`` per run and contig.

    Each iteration is one join and one aggregation over the classes of all runs, so no run has to fit in one task.
    """
    class_contigs = stage(_build_equivalence_classes(alignments, contigs))
    allocations = class_contigs.withColumn("share", expr("reads / candidates"))
    for _ in range(iterations):
        densities = stage(
            allocations.groupBy("run_id", "contig_id").agg(
                expr("sum(share / length) AS density")
            )
        )
        allocations = class_contigs.join(densities, ["run_id", "contig_id"]).selectExpr(
            *class_contigs.columns,
            "reads * (density / sum(density) OVER (PARTITION BY class_id)) AS share"
        )
    return allocations.groupBy("run_id", "contig").agg(
        expr("sum(if(candidates = 1, reads, 0)) AS unique_reads"),
        expr("sum(if(candidates > 1, reads, 0)) AS shared_reads"),
        expr("sum(share) AS estimated_reads"),
    )
