"""Graph algorithms over accounts linked by shared devices.

Iterations checkpoint their state to the shared scratch directory to limit recomputation after executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginrisk.functions.columns import all_not_null
from loginrisk.functions.logins import (
    login_order_struct,
    login_time,
    is_successful_login,
)
from loginrisk.operators.feedback import derive_labels
from loginrisk.operators.joins import skew_join
from loginrisk.operators.slices import (
    SliceBoundaries,
    before,
    with_window_measures,
    whole,
)
from loginrisk.schema import LOGIN_ORDER
from loginrisk.sources.scratch import materialize, release


def _successful_device_logins(logins: DataFrame) -> DataFrame:
    return logins.filter(is_successful_login() & all_not_null("user_id", "device_id"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``neighbour``), map each node to ``component``, the minimum node ID connected to it.

    The minimum node itself is omitted. Uses the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), which collapse even long chains in a logarithmic number of iterations.
    """
    node = F.col("node")
    neighbour = F.col("neighbour")
    min_neighbour = F.col("lowest")
    min_neighbour_agg = F.min(neighbour).alias("lowest")
    previous_checkpoints: list[DataFrame] = []
    while True:
        edges = materialize(
            edges.select(node, neighbour).filter(node != neighbour).distinct()
        )
        release(*previous_checkpoints)
        symmetric_edges = edges.union(edges.select(neighbour, node))
        degrees = materialize(
            symmetric_edges.groupBy(node).agg(
                F.count("*").alias("degree"), min_neighbour_agg
            )
        )
        if degrees.filter((min_neighbour < node) & (F.col("degree") > 1)).isEmpty():
            release(degrees)
            return symmetric_edges.filter(neighbour < node).select(
                node, neighbour.alias("component")
            )

        large_stars = materialize(
            skew_join(
                symmetric_edges.filter(neighbour > node),
                degrees,
                ["node"],
                spread_by="neighbour",
            )
            .select(
                neighbour.alias("node"), F.least(node, min_neighbour).alias("neighbour")
            )
            .distinct()
        )
        star_centres = materialize(large_stars.groupBy(node).agg(min_neighbour_agg))
        previous_checkpoints = [edges, degrees, large_stars, star_centres]
        edges = skew_join(
            large_stars, star_centres, ["node"], spread_by="neighbour"
        ).select(
            F.when(neighbour == min_neighbour, node).otherwise(neighbour).alias("node"),
            min_neighbour.alias("neighbour"),
        )


def group_users_by_shared_devices(logins: DataFrame) -> DataFrame:
    """Group users connected through shared devices and add each group's user and device counts.

    Users are linked to the device's minimum user ID rather than pairwise, so a kiosk adds only one edge per user.
    """
    user_devices = materialize(
        _successful_device_logins(logins).select("user_id", "device_id").distinct()
    )
    with_owner = materialize(
        with_window_measures(
            user_devices,
            ["device_id"],
            ["user_id"],
            owner=whole(F.min, F.col("user_id")),
        )
    )
    components = connected_components(
        with_owner.select(
            F.col("user_id").alias("node"), F.col("owner").alias("neighbour")
        )
    )
    members = materialize(
        with_owner.groupBy("user_id")
        .agg(F.count_if(F.col("owner") == F.col("user_id")).alias("own_devices"))
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select(
            "user_id",
            F.coalesce("component", "user_id").alias("group_id"),
            "own_devices",
        )
    )
    size_measures = {
        "group_users": whole(F.sum, F.lit(1)),
        "group_devices": whole(F.sum, F.col("own_devices")),
    }
    return with_window_measures(
        members, ["group_id"], ["user_id"], **size_measures
    ).drop("own_devices")


def trace_compromise(logins: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Find the earliest time each account is reachable from a confirmed compromise, moving only forward in time.

    Each iteration propagates taint to subsequent logins on the same device, then on the same account. Each login
    also points to an ancestor that would taint it, and pointer jumping resolves long chains in a logarithmic number
    of iterations. Tainted logins are pruned from the state once their taint has been propagated.
    """
    successful_logins = _successful_device_logins(logins).select(
        "event_id", "user_id", "device_id", "event_timestamp"
    )
    shared_devices = materialize(
        successful_logins.groupBy("device_id")
        .agg((F.min("user_id") < F.max("user_id")).alias("shared"))
        .filter("shared")
    )
    candidates = materialize(
        skew_join(successful_logins, shared_devices, ["device_id"], "left")
        .join(
            derive_labels(verdicts).filter("confirmed").select("event_id", "confirmed"),
            "event_id",
            "left",
        )
        .filter("shared OR confirmed")
        .select(
            *successful_logins.columns, all_not_null("confirmed").alias("confirmed")
        )
    )
    device_slices, user_slices = (
        SliceBoundaries.plan(candidates, [key], LOGIN_ORDER)
        for key in ("device_id", "user_id")
    )
    previous_login = before(F.max, login_order_struct())
    tainted = F.col("tainted")
    with_previous = user_slices.window(
        device_slices.window(candidates, {"on_device": previous_login}),
        {"of_user": previous_login},
    )
    ancestor = F.greatest("on_device", "of_user")["event_id"]
    state = materialize(
        with_previous.select(
            *candidates.columns,
            F.col("confirmed").alias("tainted"),
            ancestor.alias("ancestor"),
        )
    )
    release(shared_devices, candidates)

    def propagate_taint(slices: SliceBoundaries, df: DataFrame) -> DataFrame:
        with_exposure = slices.window(
            df, {"exposed_at": whole(F.min, F.when(tainted, login_time()))}
        )
        is_exposed = (login_time() >= F.col("exposed_at")).eqNullSafe(True)
        return with_exposure.withColumns({"passed_on": tainted, "tainted": is_exposed})

    clean_count = state.filter(~tainted).count()
    previous_clean_count = None
    while clean_count != previous_clean_count:
        clean_ancestors = (
            state.filter(~tainted)
            .select("event_id", "ancestor")
            .toDF("clean_ancestor", "further")
        )
        # Join logins without an ancestor to themselves to avoid skew on a null join key.
        join_condition = F.coalesce("ancestor", "event_id") == F.col("clean_ancestor")
        after_jump = state.join(clean_ancestors, join_condition, "left").withColumns(
            {
                "tainted": tainted | F.isnull("clean_ancestor"),
                "ancestor": F.col("further"),
            }
        )
        propagated = propagate_taint(
            user_slices,
            propagate_taint(device_slices, after_jump).select(*state.columns),
        )
        should_retain = (
            ~F.col("passed_on")
            | F.col("confirmed")
            | (login_time() == F.col("exposed_at"))
        )
        previous_state = state
        state = materialize(propagated.filter(should_retain).select(*state.columns))
        release(previous_state)
        clean_count, previous_clean_count = state.filter(~tainted).count(), clean_count

    exposure = materialize(
        state.filter(tainted)
        .groupBy("user_id")
        .agg(
            F.min("event_timestamp").alias("exposed_at"),
            F.bool_or("confirmed").alias("confirmed"),
        )
    )
    release(state)
    return (
        skew_join(
            successful_logins.withColumnRenamed("event_timestamp", "exposed_at"),
            exposure,
            ["user_id", "exposed_at"],
        )
        .groupBy("user_id", "exposed_at")
        .agg(
            F.min("event_id").alias("first_event_id"),
            F.bool_or("confirmed").alias("confirmed"),
        )
    )


def spread_risk(scores: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Propagate risk by iteratively averaging each user's maximum score with the mean risk of their devices.

    A single-user device has the same risk as its user, so only edges to shared devices are iterated over.
    """
    usage = materialize(
        scores.groupBy("user_id", "device_id").agg(
            F.max("composite_score").alias("top_score"),
            F.bool_or(is_successful_login()).alias("linked"),
        )
    )
    users = usage.groupBy("user_id").agg(
        F.max("top_score").alias("own_risk"), F.count_if("linked").alias("devices")
    )
    user_slices = SliceBoundaries.plan(usage, ["user_id"], ["device_id"])
    device_slices = SliceBoundaries.plan(usage, ["device_id"], ["user_id"])

    risk = F.col("risk")
    static_columns = ["user_id", "device_id", "own_risk", "devices", "sharers"]
    shared_usage = device_slices.window(
        usage.filter("linked"), {"sharers": whole(F.sum, F.lit(1))}
    ).filter("sharers > 1")
    edges = materialize(
        user_slices.join(shared_usage, users).select(
            *static_columns, F.col("own_risk").cast("double").alias("risk")
        )
    )
    shared_device_measures = {
        "shared_risk": whole(F.sum, F.col("device_total") / F.col("sharers")),
        "shared_devices": whole(F.sum, F.lit(1)),
    }
    unshared_risk = (F.col("devices") - F.col("shared_devices")) * risk
    updated_risk = (
        F.col("own_risk") + (F.col("shared_risk") + unshared_risk) / F.col("devices")
    ) / 2
    # Sliced windows read their input twice, so with hot keys, checkpoint every iteration to avoid recomputation.
    checkpoint_interval = 1 if user_slices.cuts or device_slices.cuts else 5
    last_checkpoint = edges
    for iteration in range(1, num_iterations + 1):
        device_totals = device_slices.window(
            edges, {"device_total": whole(F.sum, risk)}
        )
        edges = user_slices.window(device_totals, shared_device_measures).select(
            *static_columns, updated_risk.alias("risk")
        )
        if iteration % checkpoint_interval == 0:
            edges = materialize(edges)
            release(last_checkpoint)
            last_checkpoint = edges

    return users.join(
        edges.groupBy("user_id").agg(F.max(risk).alias("risk")), "user_id", "left"
    ).select("user_id", "own_risk", F.coalesce(risk, "own_risk").alias("spread_risk"))
