"""Customer report aggregations: customer counts and the leading franchise per postcode.

The two are intentionally counted differently. A *customer* is an owner's first row in the report. A
*vote* is any row, so an owner of several vehicles contributes several votes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmap.functions.columns import lookup
from tillmap.functions.labels import recode_category, rank_labels
from tillmap.operators.ordering import RunningWindow, first_per_key, number_rows

# The state to map, the franchises reported individually, and the label for all others.
STATE = "NSW"
BRANDS = ("BMW", "KAWASAKI", "KTM")
NO_BRAND = "NONE"


def normalize_franchise(brands: Sequence[str] = BRANDS) -> Column:
    return recode_category("franchise", brands, NO_BRAND)


def vote_columns(brands: Sequence[str] = BRANDS) -> dict[str, str]:
    """Map each franchise to its column name in `votes_by_postcode`."""
    return {
        brand: "".join(c if c.isalnum() else "_" for c in brand.lower()) + "_votes"
        for brand in (*brands, NO_BRAND)
    }


def postcode_in_state(state: str) -> Column:
    """Return a report row's postcode if the row is in the given state, otherwise null."""
    return F.when(F.col("state") == state, F.col("p_code"))


def filter_by_state(report: DataFrame, state: str = STATE) -> DataFrame:
    """Return the report rows in the given state that have a non-null `postcode`."""
    in_state = report.filter((F.col("state") == state) & F.col("p_code").isNotNull())
    return in_state.withColumnRenamed("p_code", "postcode")


def get_first_owner_rows(report: DataFrame) -> DataFrame:
    """Return each owner's first row and `n_rows`. Rows with a null owner id count as one owner."""
    first_rows = first_per_key(
        report, ["owner_id"], "row_id", F.count("*").alias("n_rows")
    )
    return first_rows.select(*report.columns, "n_rows")


def get_owner_postcodes(report: DataFrame, state: str = STATE) -> DataFrame:
    """Return each owner's first `row_id` and its `postcode`, null if that row is out of state."""
    # Selecting only numeric columns lets Spark use hash aggregation instead of sorting the report.
    owner_postcodes = report.select(
        "owner_id", "row_id", postcode_in_state(state).alias("postcode")
    )
    return first_per_key(owner_postcodes, ["owner_id"], "row_id")


def customers_by_postcode(report: DataFrame, state: str = STATE) -> DataFrame:
    """Compute `n_customers` per postcode, excluding owners whose first row is out of state."""
    owner_postcodes = get_owner_postcodes(report, state).dropna(subset="postcode")
    return owner_postcodes.groupBy("postcode").agg(F.count("*").alias("n_customers"))


def votes_by_postcode(
    report: DataFrame, state: str = STATE, brands: Sequence[str] = BRANDS
) -> DataFrame:
    """Count votes per postcode, with one column per franchise. Supports streaming DataFrames."""
    votes = filter_by_state(report, state).select(
        "postcode", normalize_franchise(brands).alias("vote")
    )
    columns = vote_columns(brands).items()
    return votes.groupBy("postcode").agg(
        *[F.count_if(F.col("vote") == brand).alias(name) for brand, name in columns]
    )


def franchise_standings(brands: Sequence[str] = BRANDS) -> Column:
    """Rank a row's vote columns as (label, score), highest first, breaking ties alphabetically."""
    return rank_labels(
        {brand: F.col(name) for brand, name in vote_columns(brands).items()}
    )


def total_votes(brands: Sequence[str] = BRANDS) -> Column:
    return sum(map(F.col, vote_columns(brands).values()))


def find_leading_franchises(
    votes: DataFrame, brands: Sequence[str] = BRANDS
) -> DataFrame:
    """Return the top franchise per `votes_by_postcode` row and its `margin` over the runner-up."""
    ranked = votes.select(
        "postcode",
        franchise_standings(brands).alias("ranks"),
        total_votes(brands).alias("total"),
    )
    return ranked.selectExpr(
        "postcode",
        "ranks[0].label AS franchise",
        "ranks[0].score AS votes",
        "total AS total_votes",
        "ranks[0].score - nvl(get(ranks, 1).score, 0) AS margin",
    )


def rank_franchises(
    report: DataFrame, state: str = STATE, brands: Sequence[str] = BRANDS
) -> DataFrame:
    """Rank each postcode's franchises by votes, with their shares and a global sort position."""
    standings = votes_by_postcode(report, state, brands).select(
        "postcode",
        total_votes(brands).alias("total"),
        F.posexplode(franchise_standings(brands)).alias("index", "standing"),
    )
    ranking = standings.filter("standing.score > 0").selectExpr(
        "postcode",
        "standing.label AS franchise",
        "standing.score AS votes",
        "standing.score / total AS share",
        "index + 1 AS place",
    )
    return number_rows(ranking, ["postcode", "place"], "sort_position", start=1)


def count_owner_moves(report: DataFrame) -> DataFrame:
    """Count postcode changes between each owner's consecutive rows, and the owners making them."""
    addresses = report.select(
        "owner_id", "row_id", F.col("p_code").alias("to_postcode")
    ).dropna()
    lag_window = RunningWindow(
        ["row_id"], previous={"from_postcode": F.col("to_postcode")}
    )
    moves = lag_window.within(addresses, ["owner_id"]).filter(
        "from_postcode != to_postcode"
    )
    return moves.groupBy("from_postcode", "to_postcode").agg(
        F.count("*").alias("n_moves"), F.count_distinct("owner_id").alias("n_owners")
    )


def count_cross_ownership(
    report: DataFrame, state: str = STATE, brands: Sequence[str] = BRANDS
) -> DataFrame:
    """Count how many of each franchise's owners also hold each other franchise.

    Owners are pre-aggregated by a bitmask of their franchises, which has low cardinality.
    """
    rows = report.filter((F.col("state") == state) & F.col("owner_id").isNotNull())
    bits = {label: 1 << index for index, label in enumerate(vote_columns(brands))}
    bitmask = F.bit_or(lookup(F.col("franchise"), bits)).alias("held")
    owners = (
        rows.withColumn("franchise", normalize_franchise(brands))
        .groupBy("owner_id")
        .agg(bitmask)
    )
    labels = [
        F.when(F.col("held").bitwiseAND(bit) > 0, label) for label, bit in bits.items()
    ]
    exploded_labels = F.explode(F.array_compact(F.array(*labels)))
    pairs = (
        owners.groupBy("held")
        .count()
        .withColumn("franchise", exploded_labels)
        .withColumn("other_franchise", exploded_labels)
        .groupBy("franchise", "other_franchise")
        .agg(F.sum("count").alias("n_owners"))
    )
    total_owners = F.max("n_owners").over(Window.partitionBy("franchise"))
    return pairs.withColumn("share", F.col("n_owners") / total_owners)
