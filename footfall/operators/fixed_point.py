"""Join-based fixed-point solver for ``x = c + W x`` over a sparse graph."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.frames import hash_bucket
from footfall.operators.joins import lookup_join
from footfall.session import materialize, new_workspace_path
from footfall.sinks.parquet import VersionedTable

_ITERATIONS_PER_CYCLE = 8
_HUB_ENTRY_BYTES = 64
# Contraction repeatedly squares the weights in a graph cycle. Weights below this have no effect at double precision.
_NEGLIGIBLE_WEIGHT = 1e-30


def solve(
    nodes_df: DataFrame,
    weights_df: DataFrame,
    tolerance: float = 1e-11,
    max_cycles: int | None = None,
    part_size: int = 1_000_000,
) -> DataFrame:
    """Return ``node`` and ``value``, where each value is the node's ``constant`` plus the weighted sum of its sources.

    ``nodes_df`` has ``node`` and ``constant``; ``weights_df`` has ``source``, ``target`` and ``weight``.
    The fixed-point iteration must converge. Plain iteration would take hundreds of shuffles, so after each
    cycle of a few iterations the iterates are combined to minimise the residual (reduced rank
    extrapolation, Eddy 1979), which needs only their small Gram matrix. Stops when an iteration changes
    no value by more than ``tolerance`` (relative for magnitudes above 1), or raises ``ArithmeticError``
    after ``max_cycles``, if set. If values do not decay along paths, call ``contract_chains`` first.
    Sources with more than ``part_size`` edges are salted across several tasks.
    """
    self_loops_df = nodes_df.selectExpr(
        "node AS source",
        "node AS target",
        "0D AS weight",
        "double(constant) AS constant",
    )
    edges_df = split_hubs(
        self_loops_df.unionByName(weights_df, allowMissingColumns=True), part_size
    )
    estimate_df = edges_df.filter("constant IS NOT NULL").selectExpr(
        "source AS node", "parts", "constant AS x0"
    )
    for _ in count() if max_cycles is None else range(max_cycles):
        iterates_df = materialize(_run_iterations(estimate_df, edges_df))
        max_residual, gram = _compute_residuals(iterates_df)
        if max_residual <= tolerance:
            return iterates_df.selectExpr("node", f"x{_ITERATIONS_PER_CYCLE} AS value")
        extrapolation_sql = " + ".join(
            f"{weight!r}D * x{i + 1}"
            for i, weight in enumerate(_extrapolation_weights(gram).tolist())
        )
        estimate_df = iterates_df.selectExpr(
            "node", "parts", f"{extrapolation_sql} AS x0"
        )
    raise ArithmeticError(
        f"no fixed point after {max_cycles * _ITERATIONS_PER_CYCLE} sweeps"
    )


def split_hubs(edges_df: DataFrame, part_size: int) -> DataFrame:
    """Salt each ``source``'s edges into ``parts`` buckets of about ``part_size`` edges, adding the salt as ``part``."""
    edges_df = materialize(edges_df)
    source_hash = F.xxhash64("source")
    hubs_df = (
        edges_df.groupBy(source_hash.alias("key"))
        .agg(F.ceil(F.count("*") / part_size).alias("parts"))
        .filter("parts > 1")
    )
    joined_df = lookup_join(
        edges_df,
        source_hash,
        hubs_df,
        "hub",
        F.col("target"),
        edges_df.count() // part_size * _HUB_ENTRY_BYTES,
    )
    num_parts = F.coalesce("hub.parts", F.lit(1))
    return materialize(
        joined_df.withColumns(
            {"parts": num_parts, "part": hash_bucket(num_parts, "target")}
        ).drop("hub")
    )


def contract_chains(
    nodes_df: DataFrame, weights_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return an equivalent system for ``solve`` without long chains, where values propagate one node per iteration.

    Every reference to a node with at most one source is substituted with that node's equation. This
    adds no edges and halves every chain (pointer jumping), so a chain of 10,000 nodes takes 14 rounds.
    """
    source, weight = F.col("source"), F.col("weight")
    constants_df = nodes_df.selectExpr("node AS target", "double(constant) AS weight")
    initial_terms_df = weights_df.select("source", "target", "weight").unionByName(
        constants_df, allowMissingColumns=True
    )
    terms_table = VersionedTable(
        nodes_df.sparkSession,
        new_workspace_path(nodes_df.sparkSession, "equations"),
        initial_terms_df.schema.toDDL(),
        2,
    )
    terms_table.replace(initial_terms_df)
    while True:
        terms_df = terms_table.read()
        substitutions_df = (
            terms_df.groupBy(F.col("target").alias("key"))
            .agg(
                F.count(source).alias("sources"),
                F.max(source).alias("origin"),
                F.sum(F.when(source.isNotNull(), weight)).alias("factor"),
                F.sum(F.when(source.isNull(), weight)).alias("offset"),
            )
            .filter(F.col("sources") <= 1)
        )
        if (
            substitutions_df.select(F.col("origin").alias("key"))
            .distinct()
            .join(substitutions_df, "key", "semi")
            .isEmpty()
        ):
            break
        combined_weight = weight * F.col("equation.factor")
        pruned_weight = F.when(
            F.abs(combined_weight) > _NEGLIGIBLE_WEIGHT, combined_weight
        )
        substituted_terms = F.array(
            F.struct(
                F.lit(None).alias("source"),
                (weight * F.col("equation.offset")).alias("weight"),
            ),
            F.struct(
                F.col("equation.origin").alias("source"), pruned_weight.alias("weight")
            ),
        )
        unchanged_terms = F.when(
            F.col("equation").isNull(), F.array(F.struct(source, weight))
        )
        terms_table.replace(
            lookup_join(
                terms_df.filter(source.isNotNull()),
                source,
                substitutions_df,
                "equation",
                F.col("target"),
            )
            .select("target", F.inline(unchanged_terms.otherwise(substituted_terms)))
            .unionByName(terms_df.filter(source.isNull()))
            .filter(weight.isNotNull())
            .groupBy("source", "target")
            .agg(F.sum(weight).alias("weight"))
        )
    constants_df = terms_df.filter(source.isNull()).selectExpr(
        "target AS node", "weight AS constant"
    )
    return constants_df, terms_df.filter(source.isNotNull())


def _run_iterations(estimate_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Run one cycle of iterations, storing iterate ``i`` in column ``xi``. Self-loops carry earlier iterates forward."""
    for iteration in range(_ITERATIONS_PER_CYCLE):
        state_columns = ["parts", *(f"x{i}" for i in range(iteration + 1))]
        state_aggregates = (
            F.expr(f"max({name}) FILTER (WHERE constant IS NOT NULL) AS {name}")
            for name in state_columns
        )
        replicated_df = estimate_df.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        ).drop("parts")
        estimate_df = (
            edges_df.join(
                replicated_df.withColumnRenamed("node", "source"), ["source", "part"]
            )
            .groupBy(F.col("target").alias("node"))
            .agg(
                *state_aggregates,
                F.expr(
                    f"sum(coalesce(constant, weight * x{iteration})) AS x{iteration + 1}"
                ),
            )
        )
    return estimate_df


def _compute_residuals(iterates_df: DataFrame) -> tuple[float, np.ndarray]:
    """Return the last iteration's maximum relative residual and the Gram matrix of all iterations' residuals."""
    residuals_df = iterates_df.selectExpr(
        *(
            f"(x{i + 1} - x{i}) / greatest(1, abs(x{_ITERATIONS_PER_CYCLE})) AS d{i}"
            for i in range(_ITERATIONS_PER_CYCLE)
        )
    )
    rows, columns = np.triu_indices(_ITERATIONS_PER_CYCLE)
    max_residual, *inner_products = residuals_df.selectExpr(
        f"max(abs(d{_ITERATIONS_PER_CYCLE - 1}))",
        *(f"sum(d{row} * d{column})" for row, column in zip(rows, columns)),
    ).first()
    gram = np.zeros((_ITERATIONS_PER_CYCLE, _ITERATIONS_PER_CYCLE))
    gram[rows, columns] = gram[columns, rows] = [
        product or 0.0 for product in inner_products
    ]
    return max_residual or 0.0, gram


def _extrapolation_weights(gram: np.ndarray) -> np.ndarray:
    """Return weights that sum to 1 and minimise the combined residual, or select the last iterate if the gain is small."""
    fallback_weights = np.eye(_ITERATIONS_PER_CYCLE)[-1]
    norms = np.sqrt(np.diag(gram))
    weights = (
        np.linalg.solve(
            gram / np.outer(norms, norms) + 1e-14 * np.eye(_ITERATIONS_PER_CYCLE),
            1 / norms,
        )
        / norms
    )
    weights /= weights.sum()
    return (
        weights if weights @ gram @ weights < 0.8 * gram[-1, -1] else fallback_weights
    )
