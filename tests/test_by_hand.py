"""Tests for scoring variants, backtests and models on synthetic logins with hand-computed expected results."""

from __future__ import annotations

from datetime import date

from loginrisk import schema
from loginrisk.plans import (
    backtesting,
    behavior,
    investigation,
    learning,
    scoring,
    tuning,
)
from tests.golden import TABLES
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_login,
    collect_rows,
    write_tables,
)

NEW_YORK = 1
CHICAGO = 2
LONDON = 4
SINGAPORE = 7
MUMBAI = 9
SENSITIVE_APP_ID = 6

TAKEOVER_LOGINS = [
    *[
        make_login(
            101 + n, f"2026-04-02 0{n + 1}:00:00", 1, 2, MUMBAI, status="failure"
        )
        for n in range(5)
    ],
    make_login(106, "2026-04-03 03:00:00", 1, 2, MUMBAI),
    make_login(107, "2026-04-03 03:15:00", 1, 2, MUMBAI, SENSITIVE_APP_ID),
]


def write_test_data(data_dir, logins, **extra_tables) -> str:
    return write_tables(
        data_dir,
        {
            **TABLES,
            schema.LOGINS: logins,
            **{getattr(schema, name): rows for name, rows in extra_tables.items()},
        },
    )


def get_score_differences(scores, column: str) -> dict:
    """Return ``{event_id: (composite score, alternative score)}`` for logins where the two scores differ."""
    rows = scores.filter(f"composite_score <> {column}").collect()
    return {row.event_id: (row.composite_score, row[column]) for row in rows}


def test_backtest_detects_all_three_attack_scenarios(spark, tmp_path):
    history = [
        make_login(user, "2026-04-01 09:00:00", user) for user in (1, 2, 3, 6)
    ] + [make_login(9, "2026-05-20 09:00:00", 3)]
    incidents = [
        *[(*row, 1, "credential_compromise", None) for row in TAKEOVER_LOGINS],
        (
            *make_login(201, "2026-04-01 09:15:00", 2, location=SINGAPORE),
            2,
            "impossible_travel",
            None,
        ),
        (
            *make_login(301, "2026-06-30 09:00:00", 3, application=SENSITIVE_APP_ID),
            3,
            "dormant_reactivation",
            parse_timestamp("2026-04-02"),
        ),
        (
            *make_login(401, "2026-04-02 09:00:00", 6, location=LONDON),
            4,
            "impossible_travel",
            None,
        ),
    ]
    data_dir = write_test_data(tmp_path, history, INCIDENTS=incidents)
    takeover_rules = [
        "pts_after_hours",
        "pts_failed_login",
        "pts_many_failures",
        "pts_new_device",
    ]
    assert sorted(collect_rows(backtesting.incident_backtest(spark, data_dir))) == [
        (
            1,
            7,
            7,
            10 + 20 + 25 + 10 + 30,
            "CRITICAL",
            101,
            1,
            [*takeover_rules, "pts_unusual_location"],
            True,
        ),
        (
            2,
            1,
            1,
            25 + 40,
            "HIGH",
            201,
            2,
            ["pts_impossible_travel", "pts_unusual_location"],
            True,
        ),
        (
            3,
            1,
            1,
            35 + 15,
            "HIGH",
            301,
            3,
            ["pts_dormant_reactivation", "pts_sensitive_app_risky_context"],
            True,
        ),
        (4, 1, 1, 25, "MEDIUM", 401, 8, ["pts_unusual_location"], False),
    ]
    assert sorted(collect_rows(backtesting.scenario_recall(spark, data_dir))) == [
        ("credential_compromise", 1, 1, 1.0, 95.0, 1),
        ("dormant_reactivation", 1, 1, 1.0, 50.0, 3),
        ("impossible_travel", 2, 1, 0.5, 45.0, 2),
    ]


def test_credential_compromise_chain_requires_five_failures(spark, tmp_path):
    four_failures = [
        (event_id + 100, 2, *rest) for event_id, _, *rest in TAKEOVER_LOGINS[1:]
    ]
    chains = investigation.credential_compromise_chains(
        spark, write_test_data(tmp_path, TAKEOVER_LOGINS + four_failures)
    )
    assert collect_rows(chains) == [
        (
            1,
            2,
            106,
            parse_timestamp("2026-04-03 03:00:00"),
            5,
            parse_timestamp("2026-04-02 01:00:00"),
            107,
            SENSITIVE_APP_ID,
        )
    ]


def test_point_in_time_many_failures_rule_requires_fifth_daily_failure(
    spark, golden_data
):
    differences = get_score_differences(
        scoring.point_in_time_scores(spark, golden_data), "live_score"
    )
    assert differences == {
        2: (85, 55),
        3: (40, 10),
        4: (40, 10),
        5: (40, 10),
        6: (30, 0),
    }


def test_failed_logins_do_not_make_attacker_device_trusted(spark, tmp_path):
    data_dir = write_test_data(
        tmp_path, [make_login(1, "2026-04-01 09:00:00"), *TAKEOVER_LOGINS]
    )
    differences = get_score_differences(
        scoring.trusted_history_scores(spark, data_dir), "trusted_score"
    )
    assert differences == {**dict.fromkeys(range(102, 106), (50, 95)), 106: (10, 55)}


def test_travel_is_exempt_only_if_both_locations_are_allowlisted(spark, tmp_path):
    data_dir = write_test_data(
        tmp_path,
        TABLES[schema.LOGINS],
        ALLOWLIST=[(16, LONDON), (16, SINGAPORE), (33, CHICAGO)],
    )
    assert get_score_differences(
        scoring.allowlist_travel_scores(spark, data_dir), "adjusted_score"
    ) == {12: (65, 25)}


def test_travel_between_familiar_locations_is_exempt_unless_under_one_hour(
    spark, tmp_path
):
    visits = zip(
        ["01 09:00", "01 11:00", "10 09:00", "10 11:00", "10 11:30"],
        [NEW_YORK, LONDON] * 3,
    )
    logins = [
        make_login(n, f"2026-03-{day_and_time}", location=location)
        for n, (day_and_time, location) in enumerate(visits, 1)
    ]
    scores = scoring.familiar_travel_scores(spark, write_test_data(tmp_path, logins))
    assert get_score_differences(scores, "adjusted_score") == {4: (40, 0)}


def test_vpn_login_is_tagged_by_longest_prefix_match_and_excluded_from_travel(
    spark, tmp_path
):
    logins = [
        make_login(1, "2026-03-01 09:00:00"),
        make_login(2, "2026-03-01 09:10:00", location=LONDON, address="198.18.4.200"),
        make_login(3, "2026-03-01 09:20:00"),
        make_login(4, "2026-03-01 10:00:00", location=LONDON, address="198.18.4.9"),
    ]
    vpn_exits = [
        ("198.18.4.0/24", "wide", None, parse_timestamp("2026-03-01 10:00:00")),
        ("198.18.4.192/26", "narrow", None, None),
    ]
    data_dir = write_test_data(tmp_path, logins, VPN_EXITS=vpn_exits)
    assert collect_rows(behavior.vpn_tagged_logins(spark, data_dir)) == [
        (2, 1, "198.18.4.200", "198.18.4.192/26", "narrow")
    ]
    assert get_score_differences(
        scoring.vpn_aware_travel(spark, data_dir), "adjusted_score"
    ) == {2: (65, 25), 3: (40, 0)}


def test_verdicts_adjust_rule_weight_from_following_month(spark, tmp_path):
    logins = [
        make_login(n, f"2026-{day} 23:00:00")
        for n, day in enumerate(["03-01", "03-02", "04-01", "05-01"], 1)
    ]
    verdicts = [
        (n, n, "ann", "false_positive", parse_timestamp(day), None)
        for n, day in ((1, "2026-03-31"), (2, "2026-04-01"))
    ]
    scores = tuning.adaptive_weight_scores(
        spark, write_test_data(tmp_path, logins, VERDICTS=verdicts)
    )
    assert_same_rows(
        scores.select("event_id", "adaptive_score"),
        [(1, 10.0), (2, 10.0), (3, 20 / 3), (4, 20 / 4)],
    )


def test_new_location_is_discounted_only_if_peers_used_it_in_earlier_month(
    spark, tmp_path
):
    logins = [
        *[
            make_login(user, "2026-03-02 09:00:00", user, application=SENSITIVE_APP_ID)
            for user in (1, 2, 3, 6)
        ],
        *[
            make_login(10 + user, "2026-03-09 09:00:00", user, location=CHICAGO)
            for user in (1, 2)
        ],
        make_login(
            20, "2026-04-01 09:00:00", 3, location=CHICAGO, application=SENSITIVE_APP_ID
        ),
        make_login(21, "2026-04-08 09:00:00", 3, location=MUMBAI),
        make_login(22, "2026-04-01 09:00:00", 6, location=CHICAGO, application=8),
        make_login(23, "2026-04-02 09:00:00", 6, location=CHICAGO, application=8),
    ]
    data_dir = write_test_data(tmp_path, logins)
    scores = learning.affinity_discounted_scores(spark, data_dir).filter(
        "event_id > 10"
    )
    assert sorted(collect_rows(scores)) == [
        (11, 25, False, False, 25, "MEDIUM"),
        (12, 25, False, False, 25, "MEDIUM"),
        (20, 40, True, None, 0, "LOW"),
        (21, 25, False, False, 25, "MEDIUM"),
        (22, 40, True, False, 15, "LOW"),
        (23, 0, None, None, 0, "LOW"),
    ]
    affinity_df = learning.access_affinity_model(spark, data_dir).filter(
        f"user_id = 3 AND item_id = {CHICAGO}"
    )
    assert collect_rows(affinity_df) == [
        (date(2026, 4, 1), 3, "location", CHICAGO, 4, 2, 0.5, 0.5, True)
    ]
