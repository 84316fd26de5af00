"""Check the iterative jobs against brute-force reference implementations."""

from __future__ import annotations

import itertools
import random
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest

from loginrisk import open_warehouse, score_logins
from loginrisk.operators import alerts, graph, similarity
from loginrisk.plans import investigation, investigation_sql
from loginrisk.schema import LOGINS, VERDICTS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_timestamp,
    frame,
    make_login,
    collect_rows,
    write_tables,
)

START = parse_timestamp("2025-03-09 00:00:00")


def make_sparse_logins(seed: int) -> list[tuple]:
    """Generate a few logins per user, with many tied timestamps, one hot device, and overlapping user/device IDs."""
    rng = random.Random(seed)
    ids = [None, -1, 2**40, *range(120)]
    return [
        make_login(
            event_id,
            START + timedelta(hours=rng.randrange(12)),
            user=rng.choice(ids[:20] if event_id % 3 == 0 else ids),
            device=0 if event_id % 3 == 0 else rng.choice(ids),
            status=rng.choice(["success"] * 6 + ["failure", "Success"]),
        )
        for event_id in range(240)
    ]


def filter_linkable_logins(logins: list[tuple]) -> list[tuple]:
    return [row for row in logins if row[6] == "success" and None not in row[1:3]]


def brute_force_connected_components(logins: list[tuple]) -> list[tuple]:
    edges = {row[1:3] for row in filter_linkable_logins(logins)}
    result = []
    for user in {user for user, _ in edges}:
        users, previous_users = {user}, set()
        while users != previous_users:
            previous_users = users
            devices = {device_id for user_id, device_id in edges if user_id in users}
            users = {user_id for user_id, device_id in edges if device_id in devices}
        result.append((user, min(users), len(users), len(devices)))
    return result


def brute_force_reachable_users(
    logins: list[tuple], confirmed_ids: set[int]
) -> list[tuple]:
    linkable = filter_linkable_logins(logins)
    confirmed = [row for row in linkable if row[0] in confirmed_ids]
    tainted = list(confirmed)
    for source in tainted:
        reachable = [
            row
            for row in linkable
            if (row[1] == source[1] or row[2] == source[2]) and row[5] >= source[5]
        ]
        tainted += [row for row in reachable if row not in tainted]
    return [
        (
            user,
            *min((row[5], row[0]) for row in tainted if row[1] == user),
            any(row[1] == user for row in confirmed),
        )
        for user in {row[1] for row in tainted}
    ]


def make_true_positive_verdicts(event_ids) -> list[tuple]:
    return [
        (n, event_id, "analyst", "true_positive", START, None)
        for n, event_id in enumerate(event_ids)
    ]


def test_device_groups_match_brute_force(spark, tmp_path, hot_keys):
    logins = make_sparse_logins(seed=1)
    expected = brute_force_connected_components(logins)
    assert len({row[1] for row in expected}) > 10
    assert_same_rows(
        investigation.shared_device_groups(
            spark, write_tables(tmp_path, {LOGINS: logins})
        ),
        expected,
    )


def test_long_chain_forms_single_connected_component(spark):
    users = random.Random(2).sample(range(1000, 2000), 300)
    logins = [
        make_login(2 * n + offset, START, user, n + offset)
        for n, user in enumerate(users)
        for offset in (0, 1)
    ]
    groups = graph.group_users_by_shared_devices(frame(spark, LOGINS, logins))
    assert_same_rows(groups, [(user, min(users), 300, 301) for user in users])


@pytest.mark.parametrize("seed", [3, 4])
def test_compromise_reach_matches_brute_force(spark, tmp_path, hot_keys, seed):
    logins = make_sparse_logins(seed)
    confirmed_ids = list(range(0, 240, 17))
    revised_verdict = (99, confirmed_ids[1], "analyst", "false_positive", START, None)
    data_dir = write_tables(
        tmp_path,
        {
            LOGINS: logins,
            VERDICTS: [
                *make_true_positive_verdicts([*confirmed_ids, None, 999]),
                revised_verdict,
            ],
        },
    )
    expected = brute_force_reachable_users(
        logins, set(confirmed_ids) - {confirmed_ids[1]}
    )
    assert any(not row[3] for row in expected)
    assert_same_rows(investigation.compromise_reach(spark, data_dir), expected)


def test_taint_propagates_along_chain_but_not_backward_in_time(spark):
    timestamps = [
        START + timedelta(minutes=n // 3 if n < 30 else -1) for n in range(40)
    ]
    logins = [
        make_login(n, timestamp, user=n // 2, device=(n + 1) // 2)
        for n, timestamp in enumerate(timestamps)
    ]
    expected = brute_force_reachable_users(logins, {0})
    assert len(expected) == 15
    actual = graph.trace_compromise(
        frame(spark, LOGINS, logins),
        frame(spark, VERDICTS, make_true_positive_verdicts([0])),
    )
    assert_same_rows(actual, expected)


def test_long_chain_converges_in_few_iterations_and_cleans_up_checkpoints(spark):
    users = random.Random(5).sample(range(1000, 2000), 220)
    logins = [
        make_login(n, START + timedelta(minutes=n), users[n // 2], device=(n + 1) // 2)
        for n in range(440)
    ]
    expected = brute_force_reachable_users(logins, {41})
    assert len(expected) == 200
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_dir_count = len(list(checkpoint_dir.iterdir()))
    with mock.patch.object(
        graph, "materialize", wraps=graph.materialize
    ) as materialize_spy:
        actual = graph.trace_compromise(
            frame(spark, LOGINS, logins),
            frame(spark, VERDICTS, make_true_positive_verdicts([41])),
        )
    assert_same_rows(actual, expected)
    assert (
        materialize_spy.call_count <= 16
        and len(list(checkpoint_dir.iterdir())) == initial_dir_count + 1
    )


def test_graph_jobs_handle_empty_input(spark, empty_data):
    assert investigation.shared_device_groups(spark, empty_data).isEmpty()
    assert investigation.compromise_reach(spark, empty_data).isEmpty()


def test_accounts_targeted_by_every_ip_generate_no_candidate_pairs(spark):
    targets = {
        f"address-{n}": [*range(6), *range(100 + 4 * n, 104 + 4 * n)]
        for n in range(200)
    }
    targets["accomplice"] = [*targets["address-0"], *range(5000, 5010)]
    attempts = [(address, user) for address, users in targets.items() for user in users]
    rows = [
        make_login(n, START, user, status="failure", address=address)
        for n, (address, user) in enumerate(attempts)
    ]
    logins = frame(spark, LOGINS, rows)
    assert (
        similarity.find_candidate_pairs(
            similarity.rank_targets(logins, 10), 0.5
        ).count()
        == 1
    )
    assert_same_rows(
        similarity.find_similar_sources(logins), [("accomplice", "address-0", 10, 0.5)]
    )


def test_password_spray_on_shared_targets_yields_few_candidates_with_high_recall(spark):
    rng = random.Random(6)
    targets = {f"bot-{n:04d}": set(rng.sample(range(200), 20)) for n in range(2000)}
    for n in range(200):
        shared_targets = rng.sample(
            sorted(targets[f"bot-{n:04d}"]), rng.choice([10, 12, 15, 20])
        )
        targets[f"twin-{n:04d}"] = {
            *shared_targets,
            *range(1000 + 10 * n, 1000 + 10 * n + len(shared_targets) % 10 * 2),
        }
    targets.update({f"clone-{n}": targets["bot-0000"] for n in range(5)})
    attempts = [(address, user) for address, users in targets.items() for user in users]
    rows = [
        make_login(n, START, user, status="failure", address=address)
        for n, (address, user) in enumerate(attempts)
    ]
    logins = frame(spark, LOGINS, rows)
    assert (
        similarity.find_candidate_pairs(
            similarity.rank_targets(logins, 10), 0.5
        ).count()
        < 0.01 * 2000 * 1999 / 2
    )

    overlaps = (
        (a, b, len(targets[a] & targets[b]))
        for a, b in itertools.combinations(sorted(targets), 2)
    )
    jaccard_pairs = (
        (a, b, overlap, overlap / len(targets[a] | targets[b]))
        for a, b, overlap in overlaps
        if overlap >= 5
    )
    expected = {pair for pair in jaccard_pairs if pair[3] >= 0.5}
    actual = collect_rows(similarity.find_similar_sources(logins))
    assert (
        set(actual) <= expected
        and len(set(actual)) == len(actual) >= 0.97 * len(expected) > 200
    )


def test_join_based_throttling_matches_sql_for_high_volume_users(
    spark, awkward_data, hot_keys
):
    throttled_alerts = alerts.throttle(
        score_logins(open_warehouse(spark, awkward_data)), fold_limit=20
    )
    assert_matches_sql(
        throttled_alerts, awkward_data, investigation_sql.THROTTLED_ALERTS
    )
