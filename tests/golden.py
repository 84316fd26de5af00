"""Golden dataset of logins with manually calculated risk scores. All users, devices and attacks are synthetic."""

from __future__ import annotations

from decimal import Decimal

from loginrisk import schema
from tests.support import make_login

# user, device, location, application, time, status, expected score
_LOGINS = [
    # Account takeover. Failures count for the whole day they occur on, and mark the device and location as known.
    (6, 1, 1, 1, "2026-04-29 09:00:00", "success", 0),
    (6, 2, 9, 1, "2026-04-30 07:17:00", "failure", 85),
    (6, 2, 9, 1, "2026-04-30 08:00:00", "failure", 40),
    (6, 2, 9, 1, "2026-04-30 09:00:00", "failure", 40),
    (6, 2, 9, 1, "2026-04-30 10:00:00", "failure", 40),
    (6, 1, 1, 1, "2026-04-30 12:00:00", "success", 30),
    (6, 2, 9, 1, "2026-04-30 23:00:00", "failure", 50),
    (6, 2, 9, 1, "2026-05-03 03:10:00", "success", 10),
    (6, 2, 9, 6, "2026-05-03 03:20:00", "success", 10),
    # Impossible travel: London to Singapore in 15 minutes. The travel check ignores the failed login in between.
    (16, 1, 4, 2, "2026-05-20 14:00:00", "success", 0),
    (16, 1, 1, 2, "2026-05-20 14:05:00", "failure", 35),
    (16, 1, 7, 2, "2026-05-20 14:15:00", "success", 65),
    # A dormant account logs in again from its usual device.
    (26, 1, 1, 1, "2026-03-20 10:00:00", "success", 0),
    (26, 1, 1, 8, "2026-06-19 13:22:00", "success", 50),
    # With identical timestamps, the device still counts as new and travel speed is undefined.
    (30, 1, 1, 1, "2026-03-02 09:00:00", "success", 0),
    (30, 1, 4, 1, "2026-03-02 09:00:00", "success", 45),
    # Working-hours boundaries.
    (31, 1, 1, 1, "2026-03-02 05:59:59", "success", 10),
    (31, 1, 1, 1, "2026-03-02 06:00:00", "success", 0),
    (31, 1, 1, 1, "2026-03-02 21:59:59", "success", 0),
    (31, 1, 1, 1, "2026-03-02 22:00:00", "success", 10),
    # Dormancy threshold: one second under 60 days, then exactly 60 days.
    (32, 1, 1, 8, "2026-03-01 12:00:01", "success", 0),
    (32, 1, 1, 1, "2026-04-30 12:00:00", "success", 0),
    (32, 1, 1, 1, "2026-06-29 12:00:00", "success", 35),
    # Travel thresholds: 903 km/h, then 892 km/h, then a high speed over only 111 km.
    (33, 1, 1, 1, "2026-03-02 09:00:00", "success", 0),
    (33, 1, 2, 6, "2026-03-02 10:16:00", "success", 80),
    (33, 1, 1, 1, "2026-03-02 11:33:00", "success", 0),
    (33, 1, 13, 1, "2026-03-02 11:34:00", "success", 25),
    # A location with a null city, and one with null coordinates.
    (34, 1, 14, 1, "2026-03-02 09:00:00", "success", 0),
    (34, 1, 1, 1, "2026-03-02 10:00:00", "success", 65),
    (34, 1, 15, 1, "2026-03-02 10:10:00", "success", 25),
    (34, 1, 7, 1, "2026-03-02 10:20:00", "success", 25),
    # The fifth failure has no device, so it is neither scored nor counted.
    (35, 1, 1, 1, "2026-03-02 09:00:00", "failure", 10),
    (35, 1, 1, 1, "2026-03-02 09:01:00", "failure", 10),
    (35, 1, 1, 1, "2026-03-02 09:02:00", "failure", 10),
    (35, 1, 1, 1, "2026-03-02 09:03:00", "failure", 10),
    (35, None, 1, 1, "2026-03-02 09:04:00", "failure", None),
    (35, 1, 1, 1, "2026-03-03 00:00:00", "failure", 20),
]

_LOCATIONS = [
    (1, "New York", "USA", "40.7128", "-74.0060"),
    (2, "Chicago", "USA", "41.8781", "-87.6298"),
    (4, "London", "UK", "51.5074", "-0.1278"),
    (7, "Singapore", "Singapore", "1.3521", "103.8198"),
    (9, "Mumbai", "India", "19.0760", "72.8777"),
    (13, "Nearby", "USA", "41.7128", "-74.0060"),
    (14, None, "Nowhere", "0", "0"),
]

EXPECTED_SCORES = {
    event_id: row[-1] for event_id, row in enumerate(_LOGINS, 1) if row[-1] is not None
}

TABLES = {
    schema.USERS: [
        (user_id, f"user{user_id}", None, None, None, None)
        for user_id in (1, 2, 3, 6, 16, 26, *range(30, 36))
    ],
    schema.DEVICES: [
        (device_id, f"DEV-{device_id}", None, None, None) for device_id in (1, 2)
    ],
    schema.LOCATIONS: [
        *[
            (*location, Decimal(latitude), Decimal(longitude))
            for *location, latitude, longitude in _LOCATIONS
        ],
        (15, "Unmapped", "Nowhere", None, None),
    ],
    schema.APPLICATIONS: [
        (app_id, f"APP_{app_id}", "high" if app_id > 5 else "low")
        for app_id in (1, 2, 6, 8)
    ],
    schema.LOGINS: [
        make_login(event_id, event_time, *ids, status)
        for event_id, (*ids, event_time, status, _) in enumerate(_LOGINS, 1)
    ],
}
