"""Hotspot analysis: find groups of adjacent postcodes with unusually many or few customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmap.operators.joins import null_safe_join
from tillmap.operators.spatial.chains import build_boundary_chains, shape_id
from tillmap.operators.spatial.join import find_adjacent_shapes
from tillmap.plans.maps.customer_maps import customer_density
from tillmap.plans.maps.geography import get_postal_localities, suburbs_in_lgas
from tillmap.plans.maps.owners import STATE
from tillmap.session import run_concurrently
from tillmap.sources.scratch import materialize, materialize_all

# Critical value for a two-tailed test at the 5% significance level.
Z_SCORE_THRESHOLD = 1.96


def find_customer_hotspots(
    suburbs: DataFrame,
    lgas: DataFrame,
    postcodes: DataFrame,
    report: DataFrame,
    state: str = STATE,
) -> DataFrame:
    """Compute each mapped postcode's Getis-Ord `z_score` and `label`: `hot`, `cold` or `neither`.

    A postcode's neighbourhood is itself and all postcodes with a shared or adjacent suburb. The
    score is null if all postcodes have the same customer count, or the neighbourhood is the whole
    map.
    """
    chains = build_boundary_chains(suburbs)

    def build_postcode_shapes() -> DataFrame:
        mapped = suburbs_in_lgas(suburbs.withColumn("shape", shape_id()), lgas, chains)
        localities = get_postal_localities(postcodes, state).dropna(subset="postcode")
        join_inputs = [
            mapped.select("suburb", "shape"),
            localities.select("suburb", "postcode"),
        ]
        joined = null_safe_join(*[df.distinct() for df in join_inputs], ["suburb"])
        return materialize(joined.select("shape", "postcode").distinct())

    postcode_shapes, adjacent_shapes = run_concurrently(
        suburbs.sparkSession,
        build_postcode_shapes,
        lambda: materialize(find_adjacent_shapes(chains)),
    )
    edges = adjacent_shapes.selectExpr(
        "stack(2, a_shape, b_shape, b_shape, a_shape) AS (shape, next)"
    )
    nearby_shapes = postcode_shapes.union(
        postcode_shapes.join(edges, "shape").select("next", "postcode")
    ).distinct()
    counts = customer_density(
        postcode_shapes.select("postcode").distinct(), report, state
    )
    nearby_shapes, counts = materialize_all(
        nearby_shapes, counts.toDF("postcode", "customers")
    )
    summary = counts.agg(F.count("*"), F.avg("customers"), F.stddev_pop("customers"))
    n, mean, stddev = summary.first()

    pairs = (
        nearby_shapes.join(postcode_shapes.toDF("shape", "neighbour"), "shape")
        .drop("shape")
        .distinct()
    )
    neighbourhoods = null_safe_join(
        pairs, counts.toDF("neighbour", "theirs"), ["neighbour"]
    )
    neighbourhoods = neighbourhoods.groupBy("postcode").agg(
        F.count("*").alias("neighbourhood_size"),
        F.sum("theirs").alias("neighbourhood_customers"),
    )
    size = F.col("neighbourhood_size").cast("double")
    standard_error = F.lit(stddev) * F.sqrt(
        F.try_divide(size * (n - size), F.lit(n - 1))
    )
    z_score = F.try_divide(
        F.col("neighbourhood_customers") - size * F.lit(mean), standard_error
    )
    label = F.when(z_score >= Z_SCORE_THRESHOLD, "hot").when(
        z_score <= -Z_SCORE_THRESHOLD, "cold"
    )
    scores = {"z_score": z_score, "label": label.otherwise("neither")}
    return counts.join(neighbourhoods, "postcode").withColumns(scores)
