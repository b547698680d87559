"""Clustering and prediction models for franchise ownership by postcode."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmap.functions.columns import lookup
from tillmap.functions.labels import rank_labels
from tillmap.plans.maps import owners
from tillmap.plans.maps.owners import BRANDS, STATE
from tillmap.sources.scratch import materialize

# Candidate weights for one of an owner's rows, relative to the postcode's entire distribution.
_OWNER_WEIGHTS = [0.125, 0.25, 0.5, 1.0, 2.0]


def segment_postcodes(
    report: DataFrame,
    state: str = STATE,
    brands: Sequence[str] = BRANDS,
    min_votes: int = 10,
    tolerance: float = 0.005,
) -> DataFrame:
    """Cluster postcodes by their franchise shares, with at most one segment per franchise.

    Uses k-means initialized by grouping postcodes by leading franchise, so it is deterministic and
    never fits worse than that grouping. Each iteration is one aggregation to a few rows. It stops
    once the fraction of postcodes that would change segment is at most `tolerance`.
    """
    columns = owners.vote_columns(brands)
    votes = F.col("votes")
    shares = {
        name.replace("_votes", "_share"): F.col(name) / votes
        for name in columns.values()
    }
    segment_ids = {label: segment_id for segment_id, label in enumerate(columns)}
    top_franchise = owners.franchise_standings(brands)[0]["label"]
    postcode_shares = materialize(
        owners.votes_by_postcode(report, state, brands)
        .withColumns({"votes": owners.total_votes(brands), "winner": top_franchise})
        .filter(votes >= min_votes)
        .withColumns(shares)
        .select("postcode", "votes", *shares, "winner")
    )

    # Decimal sums do not depend on row order, which keeps the centroids deterministic.
    means = [
        F.expr(f"double(avg(CAST({share} AS decimal(18,17))))") for share in shares
    ]
    centroid = F.array(*means).alias("centre")
    segment = lookup(F.col("winner"), segment_ids)
    centroids = dict(postcode_shares.groupBy(segment).agg(centroid).collect()) or {
        0: [0.0] * len(shares)
    }
    while True:
        distances = {
            segment_id: _distance(shares, point)
            for segment_id, point in centroids.items()
        }
        nearest = _argmin(distances)
        counts = F.count("*").alias("size"), F.count_if(nearest != segment).alias(
            "newcomers"
        )
        clusters = (
            postcode_shares.groupBy(nearest.alias("segment"))
            .agg(*counts, centroid)
            .collect()
        )
        if (
            sum(cluster.newcomers - tolerance * cluster.size for cluster in clusters)
            <= 0
        ):
            break
        segment, centroids = nearest, {
            cluster.segment: cluster.centre for cluster in clusters
        }

    segmented = postcode_shares.withColumn("segment", segment).drop("winner")
    return segmented.withColumn("distance", lookup(F.col("segment"), distances))


def predict_franchises(
    report: DataFrame, held_out: Column, brands: Sequence[str] = BRANDS
) -> DataFrame:
    """Predict the franchise of rows without one (`fill`) and of the `held_out` rows (`test`).

    The model uses two levels of smoothed counts: the postcode's franchise distribution (or the
    global prior for an unseen postcode), updated with the owner's rows in that postcode. The weight
    given to the owner's rows is tuned by leave-one-out accuracy on the training set.
    """
    labels = sorted(owners.vote_columns(brands))
    owner_cols, postcode_cols = (
        [f"{level}{n}" for n in range(len(labels))] for level in ("own", "local")
    )
    role = F.when(F.col("franchise").isNull(), "fill").when(held_out, "test")
    actual = F.when(F.col("franchise").isNotNull(), owners.normalize_franchise(brands))
    rows = report.select(
        "row_id", "owner_id", "p_code", role.alias("role"), actual.alias("actual")
    )

    counts = [
        F.count_if(F.col("actual") == label).alias(name)
        for label, name in zip(labels, owner_cols)
    ]
    training = materialize(
        rows.filter("role IS NULL").groupBy("owner_id", "p_code").agg(*counts)
    )
    by_postcode = materialize(
        training.groupBy("p_code").sum(*owner_cols).toDF("p_code", *postcode_cols)
    )
    global_counts = [
        1 + (count or 0) for count in by_postcode.groupBy().sum(*postcode_cols).first()
    ]
    prior = [count / sum(global_counts) for count in global_counts]

    def with_postcode_counts(df: DataFrame) -> DataFrame:
        return df.join(by_postcode, "p_code", "left").fillna(
            0, owner_cols + postcode_cols
        )

    by_owner = training.dropna(subset=["owner_id", "p_code"])
    weight = _tune_owner_weight(
        with_postcode_counts(by_owner.groupBy("p_code", *owner_cols).count()), prior
    )
    to_predict = rows.filter("role IS NOT NULL").join(
        by_owner, ["owner_id", "p_code"], "left"
    )
    best = rank_labels(
        dict(zip(labels, _label_probabilities(len(labels), F.lit(weight))))
    )[0]
    scored = _with_postcode_mix(with_postcode_counts(to_predict), prior).withColumn(
        "best", best
    )
    return scored.selectExpr(
        "row_id",
        "role",
        "actual",
        "best.label AS predicted",
        "best.score AS confidence",
    )


def _distance(columns: Sequence[str], point: Sequence[float]) -> Column:
    squared_diffs = [
        f"pow({name} - {value!r}d, 2)" for name, value in zip(columns, point)
    ]
    return F.expr(f"sqrt({' + '.join(squared_diffs)})")


def _argmin(scores: Mapping[int, Column]) -> Column:
    """Return the key with the lowest score, breaking ties by the lowest key."""
    candidates = [
        F.struct(score.alias("score"), F.lit(n).alias("n"))
        for n, score in scores.items()
    ]
    return F.array_min(F.array(*candidates))["n"]


def _with_postcode_mix(counts: DataFrame, prior: Sequence[float]) -> DataFrame:
    """Add each label's smoothed share `mix<n>`, computed from the postcode counts `local<n>`."""
    total_expr = " + ".join(f"local{n}" for n in range(len(prior)))
    share_exprs = [
        f"if(seen > 0, (local{n} + 1 / {len(prior)}) / (seen + 1), {share!r}d) AS mix{n}"
        for n, share in enumerate(prior)
    ]
    return counts.selectExpr("*", f"{total_expr} AS seen").selectExpr("*", *share_exprs)


def _label_probabilities(n_labels: int, owner_weight: Column) -> list[Column]:
    """Compute each label's probability from the postcode distribution and the owner's counts."""
    weighted_counts = [F.col(f"own{n}") * owner_weight for n in range(n_labels)]
    total_weight = sum(weighted_counts) + 1
    return [
        (count + F.col(f"mix{n}")) / total_weight
        for n, count in enumerate(weighted_counts)
    ]


def _tune_owner_weight(counts: DataFrame, prior: Sequence[float]) -> float:
    """Select the owner weight by leave-one-out accuracy on the training set.

    `counts` has the number of owners per postcode and combination of owner counts. Returns 0
    unless using the owner counts gives a statistically significant improvement.
    """
    label_ids = range(len(prior))
    owner_cols = ", ".join(f"own{n}" for n in label_ids)
    held_out = counts.selectExpr(
        "*", f"posexplode(array({owner_cols})) AS (label, n_rows)"
    )
    remaining_counts = held_out.filter("n_rows > 0").selectExpr(
        "label",
        "n_rows * count AS n_rows",
        *[
            f"{c}{n} - int(label = {n}) AS {c}{n}"
            for c in ("own", "local")
            for n in label_ids
        ],
    )

    def is_correct_expr(weight: str) -> str:
        scores = ", ".join(
            f"(-({weight} * own{n} + mix{n}) AS score, {n} AS n)" for n in label_ids
        )
        return f"int(array_min(array({scores})).n = label)"

    margins = (
        _with_postcode_mix(remaining_counts, prior)
        .selectExpr("*", f"{is_correct_expr('0')} AS base")
        .withColumn("weight", F.explode(F.lit(_OWNER_WEIGHTS)))
        .selectExpr("weight", f"n_rows * ({is_correct_expr('weight')} - base) AS gain")
        .groupBy("weight")
        .agg(F.expr("sum(gain) - 2 * sqrt(sum(abs(gain))) AS margin"))
    )
    best = margins.filter("margin > 0").orderBy(F.desc("margin"), "weight").first()
    return best.weight if best else 0.0
