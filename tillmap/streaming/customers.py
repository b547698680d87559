"""Streaming aggregates for the maps, updated as report rows and boundaries arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmap.operators.joins import null_safe_join
from tillmap.operators.spatial.chains import build_boundary_chains, shape_id
from tillmap.operators.spatial.join import find_intersecting_shapes
from tillmap.plans.maps import owners
from tillmap.plans.maps.owners import BRANDS, STATE
from tillmap.plans.maps.territories import (
    RULES,
    TerritoryRules,
    ranked_lgas,
    shown_localities,
)
from tillmap.sources.scratch import materialize
from tillmap.streaming.tables import StreamTables, Table, maintain_tables

FRANCHISE_LEADERS = Table(
    "franchise_leaders",
    "postcode bigint, franchise string, votes bigint, total_votes bigint, margin bigint",
    keys=("postcode",),
    upsert=True,
)
_CUSTOMER_COUNTS = Table(
    "customer_counts",
    "postcode bigint, postcode_count bigint",
    keys=("postcode",),
    upsert=True,
)
_OWNER_POSTCODES = Table(
    "homes",
    "owner_id bigint, row_id bigint, postcode bigint",
    keys=("owner_id",),
    upsert=True,
)
_LOCALITY_NAMES = Table(
    "locality_names",
    "suburb string, n_features bigint, rank int",
    keys=("suburb",),
    upsert=True,
)


def start_customer_counts_stream(
    report: DataFrame, job_dir: str, state: str = STATE, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that counts customers per postcode; read it with `read_customer_counts`.

    An owner's postcode comes from their lowest `row_id`, so a late row can reassign the owner.
    """

    def compute_changes(
        batch_df: DataFrame, tables: StreamTables
    ) -> dict[Table, DataFrame]:
        incoming = owners.get_owner_postcodes(batch_df, state)
        existing = tables.read(_OWNER_POSTCODES, only=incoming).toDF(
            "owner_id", "known_row_id", "known_postcode"
        )
        upserts = null_safe_join(incoming, existing, ["owner_id"], "left")
        upserts = materialize(
            upserts.filter("known_row_id IS NULL OR row_id < known_row_id")
        )
        deltas = upserts.selectExpr(
            "stack(2, postcode, 1, known_postcode, -1) AS (postcode, step)"
        )
        net_deltas = deltas.dropna().groupBy("postcode").agg(F.sum("step"))
        counts = (
            tables.read(_CUSTOMER_COUNTS, only=net_deltas)
            .union(net_deltas)
            .groupBy("postcode")
        )
        return {
            _OWNER_POSTCODES: upserts.select(incoming.columns),
            _CUSTOMER_COUNTS: counts.agg(
                F.sum("postcode_count").alias("postcode_count")
            ),
        }

    input_stream = report.select("row_id", "owner_id", "state", "p_code")
    return maintain_tables(input_stream, job_dir, compute_changes, interval)


def read_customer_counts(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return current customer counts per postcode, excluding tombstones (rows with a 0 count)."""
    return (
        StreamTables(spark, job_dir).read(_CUSTOMER_COUNTS).filter("postcode_count > 0")
    )


def start_franchise_leaders_stream(
    report: DataFrame,
    job_dir: str,
    state: str = STATE,
    brands: Sequence[str] = BRANDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream upserts to `FRANCHISE_LEADERS`. The state store holds a few counts per postcode."""
    leaders = owners.find_leading_franchises(
        owners.votes_by_postcode(report, state, brands), brands
    )
    return maintain_tables(
        leaders,
        job_dir,
        lambda df, _: {FRANCHISE_LEADERS: df},
        interval,
        output_mode="update",
    )


def start_territories_stream(
    localities: DataFrame,
    lgas: DataFrame,
    lists: DataFrame,
    job_dir: str,
    rules: TerritoryRules = RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Assign incoming localities to territories; read the result with `read_locality_territories`.

    A name is reassigned when a new locality with that name intersects a higher-priority territory.
    """
    ranked_lgas_df = ranked_lgas(lgas, lists, rules)
    lga_chains = build_boundary_chains(ranked_lgas_df)
    ranks = ranked_lgas_df.groupBy(shape_id().alias("b_shape")).agg(
        F.min("lga_rank").alias("rank")
    )
    ranks = materialize(ranks)

    def compute_changes(
        batch_df: DataFrame, tables: StreamTables
    ) -> dict[Table, DataFrame]:
        visible = shown_localities(batch_df, lists, rules).withColumnRenamed(
            "nsw_loca_2", "suburb"
        )
        intersections = find_intersecting_shapes(
            build_boundary_chains(visible), lga_chains
        )
        min_rank = F.min("rank").alias("rank")
        min_ranks = (
            intersections.join(ranks, "b_shape").groupBy("a_shape").agg(min_rank)
        )
        features = null_safe_join(
            visible.withColumn("a_shape", shape_id()), min_ranks, ["a_shape"]
        )
        incoming = features.groupBy("suburb").agg(
            F.count("*").alias("n_features"), min_rank
        )
        by_suburb = (
            tables.read(_LOCALITY_NAMES, only=incoming)
            .union(incoming)
            .groupBy("suburb")
        )
        return {
            _LOCALITY_NAMES: by_suburb.agg(
                F.sum("n_features").alias("n_features"), min_rank
            )
        }

    input_stream = localities.select("nsw_loca_2", "geometry_json")
    return maintain_tables(input_stream, job_dir, compute_changes, interval)


def read_locality_territories(
    spark: SparkSession, job_dir: str, rules: TerritoryRules = RULES
) -> DataFrame:
    """Return each locality name's territory and colour from the boundaries processed so far."""
    locality_names = StreamTables(spark, job_dir).read(_LOCALITY_NAMES)
    return locality_names.select(
        "suburb",
        "n_features",
        rules.name().alias("territory"),
        rules.color().alias("color_code"),
    )
